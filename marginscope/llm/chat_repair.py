"""Repair the structure of logged conversations with minimum-cost edits, recording each edit in an audit trail.

Conversations are split into parts of a few dozen turns. Most fit in one part, which is aligned to the grammar directly.
For longer ones, each part is aligned for every pair of start and end states. A tree reduction combines these routes
and assigns each part its states in the globally optimal repair, so splitting does not change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc,
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marginscope.llm import turn_alignment
from marginscope.llm.batches import Columns, map_batches
from marginscope.llm.staging import releasing_shuffles
from marginscope.llm.turn_alignment import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
)
from marginscope.operators.joins import lookup_join
from marginscope.operators.ranking import rank_all, running_totals
from marginscope.sources.scratch import stage, stage_with_metrics

FAULT_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
COUNTS = (*FAULT_COUNTS, "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SKEW_THRESHOLD_DIVISOR = 16
_ROUTE_COSTS_TYPE = "array<struct<route: string, cost: bigint>>"
_EDITS_TYPE = (
    "struct<cost: bigint, audit: string, turns: array<struct<was: int, role: string>>>"
)
_REPORT_BATCH_SIZE = 256


def repair_chats(
    chat_log: DataFrame, part_turns: int = 32, fan_in: int = 256
) -> DataFrame:
    """Repair a log of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``part`` of ``part_turns`` turns.

    A repaired conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are
    matched by their first letter. Keeping a turn costs 0, changing its role or inserting an empty turn costs 2, and
    deleting costs 3. Blank turns and duplicates (same role and text as an earlier turn) are always deleted. A truncated
    turn, one that does not end in ``.``, ``!`` or ``?``, costs 1 if retained.

    Each row contains the repaired ``turns``, an ``audit`` string with one letter per edit (Keep, Rerole, Insert,
    Delete), its ``cost`` and the conversation's ``n_parts``. It also counts ``gaps`` in the turn numbers, ``illegal``
    role transitions, and ``blank``, ``duplicate`` and ``truncated`` turns, each under its first matching fault.
    Combining the parts gives the full repair, whose audit is the lexicographically smallest among the minimum-cost
    repairs, regardless of conversation length.

    Null turn numbers sort first, and ties are broken by role and text. Repeated rows count as duplicates. Null roles
    and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation. Texts stay in the
    JVM regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    if part_turns < 1 or fan_in < 2:
        raise ValueError(
            "a part needs a turn, and at least two parts must be chained at a time"
        )
    turns = chat_log.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    with releasing_shuffles(chat_log.sparkSession):
        parts = _group_into_parts(_with_turn_positions(turns, part_turns), part_turns)
        parts, metrics = stage_with_metrics(parts, "chat-parts", most=F.max("n_parts"))
        routed = parts.where("n_parts = 1").withColumn("route", lit(START + END))
        if (metrics["most"] or 0) > 1:
            multi_part = parts.where("n_parts > 1")
            routes = stage(
                _find_best_routes(multi_part, metrics["most"], fan_in), "chat-routes"
            )
            routed = routed.unionByName(
                lookup_join(multi_part, routes, ["conv_id", "part"], "inner")
            )

    def compute_edits(initials: str, faults: str, route: str) -> tuple:
        cost, audit, target = turn_alignment.align(initials, faults, *route)
        return cost, audit, turn_alignment.repaired_turns(audit, target)

    edited = routed.withColumn(
        "edits",
        _memoized_arrow_udf(compute_edits, _EDITS_TYPE)("initials", "faults", "route"),
    )
    turns_expr = """transform(edits.turns, edit -> named_struct(
        'turn', get(turns, edit.was).turn,
        'role', coalesce(edit.role, get(turns, edit.was).role),
        'text', coalesce(get(turns, edit.was).text, ''))) AS turns"""
    return edited.selectExpr(
        "conv_id",
        "part",
        "n_parts",
        *FAULT_COUNTS,
        "edits.cost",
        "edits.audit",
        turns_expr,
    )


def repaired_log(repaired: DataFrame) -> DataFrame:
    """Flatten the output of ``repair_chats`` into ``conv_id``, ``turn``, ``role`` and ``text`` rows for formatting.

    Turns are renumbered consecutively from 0. ``logged_turn`` is the original number, or null for an inserted turn.
    Fully deleted conversations produce no rows. Numbering of very long conversations is distributed across tasks.
    """
    multi_part = repaired.where("n_parts > 1").withColumn("size", size("turns"))
    multi_part = running_totals(multi_part, ["conv_id"], [asc("part")], ["size"])
    parts = repaired.where("n_parts = 1").selectExpr("conv_id", "turns", "0L AS before")
    parts = parts.union(
        multi_part.selectExpr("conv_id", "turns", "running_size - size")
    )
    return parts.select(
        "conv_id", "before", posexplode("turns").alias("place", "said")
    ).selectExpr(
        "conv_id",
        "before + place AS turn",
        "said.role",
        "said.text",
        "said.turn AS logged_turn",
    )


def repair_report(repaired: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return the counts, full ``audit`` and ``repaired_sha256`` for each distinct ``conv_id``.

    Conversations without turns get zero counts. The digest covers the repaired turns as ``role:text`` lines. Partial
    digests cannot be merged, so a long conversation's parts are streamed in order, and only the audit is buffered.
    """
    lines = repaired.withColumn(
        "lines", expr("transform(turns, turn -> concat(turn.role, ':', turn.text))")
    )
    lines = lines.withColumn("text", array_join("lines", "\n").cast("binary")).drop(
        "turns", "lines"
    )
    single_part = lines.where("n_parts = 1").select(
        "conv_id", *COUNTS, "audit", sha2("text", 256).alias("repaired_sha256")
    )
    multi_part = (
        lines.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    reports = single_part.unionByName(
        map_batches(
            multi_part, single_part.schema.toNullable().toDDL(), _aggregate_parts
        )
    )
    defaults = {
        **dict.fromkeys(COUNTS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return lookup_join(
        conv_ids.select("conv_id").distinct(), reports, ["conv_id"]
    ).fillna(defaults)


def _with_turn_positions(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's 1-based ``position``, its conversation's ``n_turns``, and the ``came_before`` duplicate flag.

    Skewed conversations, with over 1/16 of an average partition's rows, are ranked across tasks. There are few enough
    of them to broadcast their keys.
    """
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(
        part_turns**2, turns.count() // (num_partitions * _SKEW_THRESHOLD_DIVISOR)
    )
    skewed_keys = (
        turns.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"))
        .where(col("n_turns") > skew_threshold)
    )
    skewed_keys, metrics = stage_with_metrics(
        skewed_keys, "giant-chats", giants=F.count("*")
    )
    order = [asc_nulls_first("turn"), asc("role"), asc("text")]

    conv_window = Window.partitionBy("conv_id")
    duplicate_window = Window.partitionBy("conv_id", "role", "text")
    non_skewed = (
        lookup_join(turns, broadcast(skewed_keys), ["conv_id"], "anti")
        .withColumn("position", row_number().over(conv_window.orderBy(*order)))
        .withColumn("n_turns", F.count("*").over(conv_window))
        .withColumn(
            "came_before", col("position") > F.min("position").over(duplicate_window)
        )
    )
    if not metrics["giants"]:
        return non_skewed

    # Use the source partition ID as the final sort key, so that even identical rows can be split across tasks.
    skewed = lookup_join(
        turns, broadcast(skewed_keys), ["conv_id"], "inner"
    ).withColumn("origin", spark_partition_id())
    skewed = rank_all(skewed, ["conv_id"], [*order, asc("origin")], "position")
    digest = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    skewed = stage(skewed.withColumn("digest", digest), "giant-turns")
    first_seen = skewed.groupBy("conv_id", "digest").agg(
        F.min("position").alias("first")
    )
    skewed = lookup_join(skewed, first_seen, ["conv_id", "digest"]).withColumn(
        "came_before", expr("position > first")
    )
    return non_skewed.unionByName(skewed.select(*non_skewed.columns))


def _group_into_parts(ranked_turns: DataFrame, part_turns: int) -> DataFrame:
    """Aggregate into one row per part with its ``turns``, ``initials`` and ``faults`` strings, and fault counts."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(col("ending") == "", BLANK)
        .when(col("came_before"), DUPLICATE)
        .when(~col("ending").isin(*".!?"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?')")
    classified = ranked_turns.withColumn("ending", last_char).withColumns(
        {"fault": fault, "initial": initial}
    )

    # Copy each part's last turn into the next part to detect gaps and illegal role transitions across the boundary.
    own_part, next_part = (
        f"({pos}) div {int(part_turns)}"
        for pos in ("position - 1", "least(position, n_turns - 1)")
    )
    parts = (
        classified.withColumn(
            "part", explode(expr(f"sequence({own_part}, {next_part})"))
        )
        .groupBy(
            "conv_id",
            "part",
            expr(f"(n_turns - 1) div {int(part_turns)} + 1").alias("n_parts"),
        )
        .agg(
            _collect_sorted(struct("position", "turn", "initial")).alias("seen"),
            _collect_sorted(
                when(
                    expr(f"part = {own_part}"),
                    struct("position", "turn", "role", "text", "initial", "fault"),
                )
            ).alias("turns"),
        )
    )
    transitions = "transform(slice(seen, 2, size(seen)), (later, i) -> struct(seen[i] AS earlier, later AS later))"
    code_cols = {
        f"{name}s": array_join(f"turns.{name}", "") for name in ("initial", "fault")
    }
    parts = parts.withColumns({"steps": expr(transitions), **code_cols})
    is_illegal = (
        "concat(step.earlier.initial, step.later.initial) NOT IN ('su', 'ua', 'au')"
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    counts = {
        "gaps": expr(
            "aggregate(steps, 0L, (n, step) -> n + greatest(step.later.turn - step.earlier.turn - 1, 0))"
        ),
        "illegal": expr(f"size(filter(steps, step -> {is_illegal}))"),
        **{
            name: regexp_count("faults", lit(code))
            for name, code in fault_codes.items()
        },
    }
    return parts.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    ).drop("seen", "steps")


def _collect_sorted(column: Column) -> Column:
    return sort_array(collect_list(column))


def _find_best_routes(parts: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Find each part's ``route``: its start and end states in the optimal repair of its conversation."""

    def merge_routes(groups: pa.Array) -> pa.Array:
        route_costs = (
            [[(x["route"], x["cost"]) for x in part] for part in row]
            for row in groups.to_pylist()
        )
        return pa.array(
            map(turn_alignment.chained, route_costs), groups.type.value_type
        )

    part_routes_udf = _memoized_arrow_udf(
        turn_alignment.ways_through, _ROUTE_COSTS_TYPE
    )
    candidate_routes = part_routes_udf(
        "initials", "faults", expr("part = 0"), expr("part = n_parts - 1")
    )
    level = parts.select("conv_id", "part", candidate_routes.alias("ways"))
    while max_parts > 1:
        grouped = level.groupBy(
            "conv_id", expr(f"part div {int(fan_in)}").alias("above")
        )
        grouped = grouped.agg(
            _collect_sorted(struct("part", "ways"))["ways"].alias("pieces")
        )
        level = grouped.select(
            "conv_id", "above", arrow_udf(merge_routes, _ROUTE_COSTS_TYPE)("pieces")
        ).toDF(*level.columns)
        max_parts = -(-max_parts // fan_in)
    states = level.selectExpr("conv_id", "binary(ways[0].route) AS states")
    exploded = states.selectExpr(
        "*", "explode(sequence(0, length(states) - 2)) AS part"
    )
    return exploded.selectExpr(
        "conv_id",
        "bigint(part) AS part",
        "string(substr(states, part + 1, 2)) AS route",
    )


def _memoized_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-level function as an Arrow UDF, memoized per batch because few conversation structures are distinct."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(lru_cache(None)(func), *(column.to_pylist() for column in columns))
            ),
            arrow_type,
        )

    return arrow_udf(apply, return_type)


def _aggregate_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    reports = []
    names = ("conv_id", *COUNTS, "audit", "repaired_sha256")
    for conv_id, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        totals, audits, digest, separator = [0] * len(COUNTS), [], hashlib.sha256(), b""
        for part in parts:
            totals = [total + part[name] for total, name in zip(totals, COUNTS)]
            audits.append(part["audit"])
            if part["text"]:
                digest.update(separator + part["text"])
                separator = b"\n"
        reports.append((conv_id, *totals, "".join(audits), digest.hexdigest()))
        if len(reports) == _REPORT_BATCH_SIZE:
            yield dict(zip(names, zip(*reports)))
            reports = []
    if reports:
        yield dict(zip(names, zip(*reports)))
