"""Month-end close: ingest ledger changes and extract files, then advance the reporting periods.

::

    <output_dir>/margin_fact/, report_control/    stored tables backing the published views
    <output_dir>/extract/                         loaded and quarantined extract records
    <output_dir>/summaries/                       snapshots of the published margin summary after each stage
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, lit, localtimestamp

from marginscope.functions.months import parse_month
from marginscope.plans.extract_load import ExtractStore
from marginscope.plans.maintenance import apply_changes
from marginscope.plans.resuming import claim_output, compute_digest
from marginscope.reports import catalog
from marginscope.reports.margin import margin_summary_view
from marginscope.reports.periods import ReportPeriods
from marginscope.sources import MonthlyTable, StoredTable, Tables
from marginscope.sources.files import SharedPath
from marginscope.sources.schemas import REPORT_CONTROL
from marginscope.sources.stored import unpartitioned


def close_month(
    inputs: Tables, output_dir: str, current_period: str, comparison_period: str
) -> DataFrame:
    """Run the four stages of the month-end close and return the margin summary published after each ``stage``.

    Stage 0 writes the margin and control tables, 1 merges the ledger changes, 2 appends valid extract records, and
    3 updates the reporting periods. This order ensures readers never see the new periods before their data is complete.
    The session's views are republished after every stage.

    A rerun on the same output skips completed stages and ingests nothing twice. A rerun with different periods or
    feeds is rejected.
    """
    months = {"current_period": current_period, "comparison_period": comparison_period}
    for month in months.values():
        parse_month(month)
    spark = inputs.spark
    feed_digests = {
        name: compute_digest(inputs.read(name))
        for name in ("ledger_changes", "fact_extract")
    }
    claim_output(SharedPath(spark, output_dir), **months, **feed_digests)

    fact = MonthlyTable(spark, f"{output_dir}/margin_fact")
    control = StoredTable(
        spark, f"{output_dir}/report_control", REPORT_CONTROL, unpartitioned()
    )
    summary_template = _with_stage(
        margin_summary_view(inputs.fact, ReportPeriods.fixed(None, None)), 0
    )
    summaries = StoredTable(
        spark, f"{output_dir}/summaries", summary_template.schema, unpartitioned()
    )

    def store_inputs() -> None:
        fact.overwrite(inputs.fact)
        control.overwrite(inputs.control)

    def load_extract() -> None:
        extract_store = ExtractStore(spark, f"{output_dir}/extract")
        extract_store.load(inputs.extract)
        fact.append_once(_to_margin_rows(extract_store.loaded.read()), step=0)

    def publish_views() -> None:
        catalog.publish_views(
            Tables(spark, margin_fact=fact.path, report_control=control.path)
        )

    stages = (
        store_inputs,
        lambda: apply_changes(inputs, fact),
        load_extract,
        lambda: control.overwrite(
            control.read().withColumns(
                {name: lit(month) for name, month in months.items()}
            )
        ),
    )
    # Each completed stage increments the summaries table version, which serves as the checkpoint.
    if summaries.version == len(stages):
        publish_views()
    for stage_index in range(summaries.version, len(stages)):
        stages[stage_index]()
        publish_views()
        summaries.append(
            _with_stage(catalog.read_view(spark, "v_margin_summary"), stage_index)
        )
    return summaries.read().orderBy("stage", "period_label")


def _with_stage(summary: DataFrame, stage: int) -> DataFrame:
    return summary.select(lit(stage).cast("bigint").alias("stage"), "*")


def _to_margin_rows(records: DataFrame) -> DataFrame:
    """Assign negative surrogate keys to extract records, which lack ledger ids, so later changes cannot collide."""
    surrogate_key = bitwise_not("record_id")
    return records.withColumns(
        {
            "line_id": surrogate_key,
            "txn_id": surrogate_key,
            "loaded_at": localtimestamp(),
        }
    )
