"""Batch processing of the report requests table.

::

    <output>/answers/<report>/    JSON response records, each tagged with its request ID
    <output>/requests/            one record per request: whether it was accepted, its arguments and its row count
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero
from marginscope.operators.shaping import with_position
from marginscope.plans.concurrency import run_concurrently
from marginscope.plans.resuming import claim_output, compute_digest
from marginscope.reports import batches
from marginscope.reports.customers import account_history_order
from marginscope.reports.periods import ReportPeriods, report_config
from marginscope.reports.registry import PERIOD_REPORTS
from marginscope.reports.summed_lines import PREAGGREGATED_REPORTS, summed_lines
from marginscope.sources import Tables
from marginscope.sources.files import SharedPath
from marginscope.sources.json_records import publish_json_records, read_json_records
from marginscope.sources.schemas import FLAG, ID, TEXT, build_schema
from marginscope.sources.scratch import stage

REQUEST_LOG = build_schema(
    request_id=ID,
    report_name=TEXT,
    accepted=FLAG,
    months_used=ID,
    limit_used=ID,
    period_used=TEXT,
    answer_rows=ID,
)


def process_requests(
    tables: Tables, output: str, today: date | None = None
) -> DataFrame:
    """Write responses for accepted requests and return the log of all requests, including rejected ones.

    Cost scales with the number of distinct reports rather than requests: each report is computed once for all of its
    requests, and reports that support pre-aggregation share one scan of the fact table. ``output`` is tied to one set
    of requests, report periods and run date. A rerun with the same inputs resumes without rewriting completed output;
    different inputs raise ``OutputConflictError``.
    """
    spark = tables.spark
    output_dir = SharedPath(tables.spark, output)
    periods = ReportPeriods.from_control(tables.control)
    today = today or spark.sql("SELECT current_date()").first()[0]
    claim_output(
        output_dir,
        requests=compute_digest(tables.requests),
        settings=compute_digest(tables.control),
        day=today.isoformat(),
    )
    if not (output_dir / "requests").exists():
        resolved_requests = stage(
            batches.resolve_requests(tables.requests, periods), "requests"
        )
        # Safe to collect: there are at most thirteen distinct report names.
        report_names = [
            row.report_name
            for row in resolved_requests.filter("accepted")
            .select("report_name")
            .distinct()
            .collect()
        ]
        responses_dir = output_dir / "answers"
        fact = tables.fact
        report_inputs = dict.fromkeys(report_names, fact)
        reports_to_preaggregate = PREAGGREGATED_REPORTS.intersection(
            report_names
        ).difference(responses_dir.names())
        if len(reports_to_preaggregate) > 1:
            preaggregated = summed_lines(fact, reports_to_preaggregate, periods, today)
            report_inputs |= dict.fromkeys(reports_to_preaggregate, preaggregated)
            periods = periods.with_days_counted(preaggregated)

        def publish_responses(name: str) -> str:
            if not (responses_dir / name).exists():
                responses = _build_responses(
                    name,
                    report_inputs[name],
                    tables.control,
                    resolved_requests,
                    periods,
                    today,
                )
                publish_json_records(responses, responses_dir, name)
            return str(responses_dir / name)

        published_rows = spark.read.schema(build_schema(REQUEST_ID=ID)).json(
            list(run_concurrently(spark, report_names, publish_responses).values())
        )
        row_counts = (
            published_rows.toDF("request_id")
            .groupBy("request_id")
            .agg(measures.row_count("answer_rows"))
        )
        request_log = resolved_requests.join(
            row_counts, "request_id", "left"
        ).withColumn("answer_rows", or_zero("answer_rows"))
        publish_json_records(
            request_log.select(*REQUEST_LOG.names), output_dir, "requests"
        )
    return read_json_records(spark, str(output_dir / "requests"), REQUEST_LOG).select(
        *REQUEST_LOG.names
    )


def _build_responses(
    name: str,
    fact: DataFrame,
    control: DataFrame,
    resolved_requests: DataFrame,
    periods: ReportPeriods,
    today: date | None,
) -> DataFrame:
    """Return the report rows for each request, sorted by request ID and then by the report's sort order."""
    match name:
        case "top_customers":
            return (
                batches.top_customers_batch(fact, resolved_requests)
                .orderBy("request_id", "place")
                .drop("place")
            )
        case "product_performance":
            return (
                batches.product_performance_batch(fact, resolved_requests)
                .orderBy("request_id", "place")
                .drop("place")
            )
        case "account_history":
            return batches.account_history_batch(
                fact, resolved_requests, today
            ).orderBy("request_id", *account_history_order())
        case "margin_history":
            return batches.margin_history_batch(fact, resolved_requests, today).orderBy(
                "request_id", desc("period_month")
            )

    # The other reports are computed once without arguments, and their rows are replicated for each request.
    report = (
        report_config(control)
        if name == "report_config"
        else PERIOD_REPORTS[name](fact, periods)
    )
    report_rows = stage(
        with_position(report).withColumn("report_name", lit(name)), name
    )
    if name == "subgroup_performance":
        responses = batches.subgroup_performance_batch(report_rows, resolved_requests)
    else:
        responses = resolved_requests.select("request_id", "report_name").join(
            report_rows, "report_name"
        )
    return responses.orderBy("request_id", "position").select(
        "request_id", *report.columns
    )
