"""Format chat logs as training text, keeping only the latest snapshot of each incrementally logged conversation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    asc,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    desc,
    expr,
    flatten,
    length,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from marginscope.llm.staging import releasing_shuffles
from marginscope.operators.joins import lookup_join
from marginscope.operators.ranking import rank_all, running_totals
from marginscope.sources.scratch import stage, stage_with_metrics

# Sort order for roles that share a turn number. Any other role sorts after these.
_ROLE_ORDER = ("system", "user", "assistant")

_MESSAGE_KEYS = ["conv_id", "turn", "digest"]
_HASH_HALVES = ["high", "low"]
_SKEW_THRESHOLD_DIVISOR = 16
_RENDERED_TURNS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A message is rendered as ``opening + role + separator + text + closing``. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def escaped(self, content: Column) -> Column:
        """Escape template markers by inserting a space, so message content cannot inject an extra turn."""
        for marker in (self.opening.strip(), self.closing.strip()):
            if len(marker) > 1:
                content = replace(
                    content, lit(marker), lit(f"{marker[0]} {marker[1:]}")
                )
        return content


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Deduplicate and render the conversations in a log with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Only maximal conversations are kept, meaning those that are not a prefix of a longer one. Identical conversations
    are deduplicated to the smallest id and counted in ``n_copies``. Each conversation produces one row regardless of
    length. ``trained_spans`` holds the character ranges of ``text`` that contribute to the loss: the trained role's
    message content, including the closing marker. If conversations are too large for a single row, set ``part_turns``
    to get one row per ``part`` of that many messages instead.

    Turn numbers are used only for ordering. Null turns sort last, and ties are broken by role and then by message
    digest. Duplicate rows count once. A null role becomes "unknown" and a null text becomes empty. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and an empty log returns no rows.

    Deduplication uses digests only, and the text is then shuffled once. Only skewed conversations, those larger than
    both a part and a sixteenth of a partition, are distributed across tasks at the cost of a second shuffle.
    """
    messages = log.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    with releasing_shuffles(log.sparkSession):
        skewed_ids = _find_skewed_conv_ids(messages, part_turns or _RENDERED_TURNS)
        skewed_ids, metrics = stage_with_metrics(
            skewed_ids, "giant-chats", giants=count("*")
        )
        regular, skewed = (
            messages.join(broadcast(skewed_ids), "conv_id", how)
            for how in ("anti", "semi")
        )
        prefixes = _prefix_hashes_within_partitions(regular)
        if metrics["giants"]:
            skewed_prefixes = stage(
                _prefix_hashes_across_partitions(skewed), "giant-prefixes"
            )
            prefixes = prefixes.unionByName(skewed_prefixes)
        maximal = stage(_find_maximal_conversations(prefixes), "maximal-chats")

    # Repartition once so the join, ranking and rendering share a single shuffle of the text.
    ranked_messages = _with_positions(
        _with_sort_columns(regular.repartition("conv_id").join(maximal, "conv_id"))
    )
    chats = _render(ranked_messages, template, part_turns)
    if metrics["giants"]:
        positions = lookup_join(
            skewed_prefixes.select(*_MESSAGE_KEYS, "position"),
            maximal,
            ["conv_id"],
            "inner",
        )
        ranked_messages = lookup_join(
            _with_sort_columns(skewed), positions, _MESSAGE_KEYS, "inner"
        )
        chats = chats.unionByName(_render(ranked_messages, template, part_turns))
    return chats


def _find_skewed_conv_ids(messages: DataFrame, part_turns: int) -> DataFrame:
    """Return the ids of conversations with too many rows for one task. There are at most a few per partition."""
    num_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(
        part_turns, messages.count() // (num_partitions * _SKEW_THRESHOLD_DIVISOR)
    )
    return (
        messages.groupBy("conv_id")
        .count()
        .filter(col("count") > skew_threshold)
        .select("conv_id")
    )


def _with_sort_columns(messages: DataFrame) -> DataFrame:
    """Add ``precedence`` and ``digest``, the tie-breakers for messages in the same turn."""
    precedence = array_position(array(*map(lit, reversed(_ROLE_ORDER))), col("role"))
    digest = unhex(md5(concat_ws(":", length("role"), "role", "text")))
    return messages.withColumns({"precedence": precedence, "digest": digest})


def _message_sort_keys() -> list[Column]:
    return [asc_nulls_last("turn"), desc("precedence"), asc("digest")]


def _with_positions(messages: DataFrame) -> DataFrame:
    """Add each message's 1-based ``position`` in its conversation. Duplicate rows get the same position."""
    window = Window.partitionBy("conv_id").orderBy(*_message_sort_keys())
    return messages.withColumn("position", dense_rank().over(window).cast("bigint"))


def _with_hash_terms(messages: DataFrame) -> DataFrame:
    """Add two hashes of each message's position and digest, whose running sums form the 128-bit prefix hash."""
    return messages.withColumns(
        {
            half: xxhash64(lit(half), "position", "digest").cast("decimal(20, 0)")
            for half in _HASH_HALVES
        }
    )


def _prefix_hashes_within_partitions(messages: DataFrame) -> DataFrame:
    """Return each distinct message's ``position``, its conversation's ``n_turns`` and its rolling ``prefix`` hash."""
    deduped = (
        _with_sort_columns(messages)
        .select(*_MESSAGE_KEYS, "precedence")
        .repartition("conv_id")
        .distinct()
    )
    window = Window.partitionBy("conv_id")
    prefix = struct(
        *(
            F.sum(half).over(window.orderBy(*_message_sort_keys())).alias(half)
            for half in _HASH_HALVES
        )
    )
    n_turns = count("*").over(window).alias("n_turns")
    return _with_hash_terms(_with_positions(deduped)).select(
        *_MESSAGE_KEYS, "position", n_turns, prefix.alias("prefix")
    )


def _prefix_hashes_across_partitions(messages: DataFrame) -> DataFrame:
    """Compute prefix hashes with distributed running totals, so a conversation can span any number of tasks."""
    deduped = (
        _with_sort_columns(messages).select(*_MESSAGE_KEYS, "precedence").distinct()
    )
    ranked = _with_hash_terms(
        rank_all(deduped, ["conv_id"], _message_sort_keys(), "position")
    ).withColumn("messages", lit(1))
    totals = running_totals(
        ranked, ["conv_id"], [asc("position")], [*_HASH_HALVES, "messages"]
    )
    prefix = struct(*(col(f"running_{half}").alias(half) for half in _HASH_HALVES))
    return totals.select(
        *_MESSAGE_KEYS,
        "position",
        col("total_messages").alias("n_turns"),
        prefix.alias("prefix"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides are deduplicated by hash first, so a common opening turn is a single row in the anti-join.
    """
    conversations = prefixes.filter("position = n_turns").groupBy("prefix", "n_turns")
    conversations = conversations.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("position < n_turns").select("prefix").distinct()
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _render(
    messages: DataFrame, template: ChatTemplate, part_turns: int | None
) -> DataFrame:
    parts = _render_parts(messages, template, part_turns or _RENDERED_TURNS)
    if part_turns:
        return parts
    running_length = F.sum(length("text")).over(
        Window.partitionBy("conv_id").orderBy("part")
    )
    shifted_spans = "transform(trained_spans, span -> struct(span.start + before AS start, span.stop + before AS stop))"
    return (
        parts.withColumn("before", (running_length - length("text")).cast("int"))
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(
            sort_array(
                collect_list(struct("part", "text", expr(shifted_spans).alias("spans")))
            ).alias("parts")
        )
        .withColumns(
            {
                "text": array_join("parts.text", ""),
                "trained_spans": flatten("parts.spans"),
            }
        )
        .drop("parts")
    )


def _render_parts(
    messages: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    rendered = struct(
        "position",
        concat(
            lit(template.opening),
            template.escaped(col("role")),
            lit(template.separator),
        ).alias("head"),
        concat(template.escaped(col("text")), lit(template.closing)).alias("body"),
        (col("role") == template.trained_role).alias("trained"),
    )
    part = expr(f"(position - 1) div {int(part_turns)}").alias("part")
    parts = messages.groupBy("conv_id", part, "n_turns", "n_copies")
    parts = parts.agg(sort_array(collect_set(rendered)).alias("messages"))

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["head"])
        stop = start + length(message["body"])
        span = struct(start.alias("start"), stop.alias("stop"))
        spans = when(message["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(stop.alias("length"), spans.alias("spans"))

    initial = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, stop: int>>))"
    )
    text = array_join(
        transform("messages", lambda message: concat(message["head"], message["body"])),
        "",
    )
    spans = aggregate("messages", initial, accumulate_spans)["spans"]
    return parts.withColumns({"text": text, "trained_spans": spans}).drop("messages")
