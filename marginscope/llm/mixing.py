"""Weighted mixing of sources, using built-in Spark functions only.

Each source's words are packed into fixed-length blocks. The number of slots per source is sampled for every output
shard, a pseudorandom permutation maps each source's slots to block indexes, and the blocks are joined by index. No step
sorts or collects a whole source, and the plan is computed from word counts before any text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marginscope.llm.columns import row_key
from marginscope.llm.staging import repartition_work_items
from marginscope.operators.joins import latest_per_key, lookup_join
from marginscope.operators.ranking import rank_all, running_totals
from marginscope.sources.scratch import stage, stage_with_metrics

WeightFn = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_STEPS = 48
_TICKETS_PER_ROW = 4096


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign the weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_all(sources, [], [asc_nulls_last("source")], "place")
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return ranked.withColumn(
            "weight", weight_array[((col("place") - 1) % len(weights)).cast("int")]
        ).drop("place")

    return assign_weights


def named_weights(weights: Mapping[str | None, float]) -> WeightFn:
    """Assign weights by source name, excluding unlisted sources from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``layout`` has each document's ``size``
    and its ``offset`` in its source. ``slots`` maps each ``shard`` and ``slot`` to the ``source`` and ``block`` that
    fill it, and the number of words used.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and the words ``taken``, counting repeats."""
        segments = self._pieces(self.layout).select(
            "serial", "source", "block", "start", "stop"
        )
        sampled = lookup_join(segments, self.slots, ["source", "block"], "inner")
        n_words = greatest(least("stop", "n_words") - col("start"), lit(0))
        doc_usage = self.layout.join(
            sampled.groupBy("serial").agg(F.sum(n_words).alias("taken")),
            "serial",
            "left",
        )
        return lookup_join(doc_usage, self.sources, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return ``slots`` with each slot's space-joined ``text`` and the ``doc_ids`` and ``doc_words`` it contains."""
        texts = latest_per_key(
            self.docs.select(row_key().alias("key"), "text"), ["key"], ["key"]
        )
        tokenized = self.layout.join(texts, "key").withColumn(
            "words", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
        )
        segment = struct(
            "start", "doc_id", (col("stop") - col("start")).alias("size"), "piece"
        )
        # A block is sampled at most once per epoch, so the join has no hot key and need not reshuffle the blocks.
        join_key = concat_ws(":", "block", "source").alias("index")
        packed = self._pieces(tokenized.drop("text"), with_text=True).select(
            join_key, segment.alias("piece")
        )
        packed = (
            packed.repartition("index")
            .groupBy("index")
            .agg(sort_array(collect_list("piece")).alias("pieces"))
        )

        filled_slots = packed.join(self.slots.select("*", join_key), "index")
        filled_slots = filled_slots.withColumn(
            "pieces", expr("filter(pieces, piece -> piece.start < n_words)")
        )
        return filled_slots.selectExpr(
            *self.slots.columns,
            "pieces.doc_id AS doc_ids",
            "transform(pieces, piece -> least(piece.size, n_words - piece.start)) AS doc_words",
            "substring_index(array_join(pieces.piece, ' '), ' ', int(n_words)) AS text",
        )

    def _pieces(self, layout: DataFrame, with_text: bool = False) -> DataFrame:
        """Return one row per ``block`` that a document overlaps, with its ``start`` and ``stop`` in that block."""
        offset = col("offset")
        end = col("offset") + col("size")

        def build_segment(block: Column) -> Column:
            block_start = block * self.block_words
            start = greatest(offset, block_start)
            stop = least(end, block_start + self.block_words)
            fields = [
                block.alias("block"),
                (start - block_start).alias("start"),
                (stop - block_start).alias("stop"),
            ]
            if with_text:
                words = F.slice(
                    "words",
                    (start - offset + 1).cast("int"),
                    (stop - start).cast("int"),
                )
                fields.append(array_join(words, " ").alias("piece"))
            return struct(*fields)

        block_ids = sequence(
            _div(offset, self.block_words), _div(end - 1, self.block_words)
        )
        return layout.filter("size > 0").select(
            "serial", "doc_id", "source", inline(transform(block_ids, build_segment))
        )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of documents (``doc_id``, ``text``, ``source``) sized at ``share`` times their total word count.

    Words are split on ASCII whitespace. Sources contribute in proportion to their weights, but each is capped at
    ``max_epochs`` passes, with the excess redistributed to the others. Each contributes its target rounded to a whole
    word: only the last block of an epoch and the final sampled block can be partial. No block repeats until its source
    is exhausted.

    Null is treated as a separate source. Null and empty texts have size 0, long ones span blocks, and duplicate rows
    and ids count as separate documents. Other columns are ignored, and empty input yields an empty mix. The plan
    depends only on the rows and the seed.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    doc_sizes = docs.select(
        "doc_id", "source", row_key().alias("key"), size.alias("size")
    )
    doc_sizes = stage(
        doc_sizes.withColumn("serial", monotonically_increasing_id()), "sizes"
    )

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_target_sizes(weight_fn(source_sizes), share, max_epochs)

    # The serial only breaks ties between rows with the same id and text, so their order cannot affect the result.
    shuffle_order = [xxhash64("key", lit(seed)), col("key"), col("serial")]
    layout = running_totals(doc_sizes, ["source"], shuffle_order, ["size"])
    layout = stage(
        layout.select(*doc_sizes.columns, expr("running_size - size AS offset")),
        "layout",
    )

    quotas = _compute_quotas(sources, block_words)
    # Slots are exploded from a few counts. Without staging, the planner underestimates their size and broadcasts them.
    slots = stage(
        _assign_blocks_to_slots(
            _sample_shard_counts(quotas, shard_blocks, seed), quotas, block_words, seed
        ),
        "slots",
    )
    return MixPlan(docs, sources, layout, slots, block_words)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``0 .. size - 1``.

    This is Hoang, Morris and Rogaway's swap-or-not shuffle, which works for any size and needs no lookup table.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - value, size)
        return when(
            xxhash64(key, step, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_STEPS)), index.cast("bigint"), swap_or_not
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target``: the source's weight times a global scale factor, capped at ``max_epochs`` times its size.

    Sources reach their caps in order of size-to-weight ratio. Capping any prefix of that order gives a scale factor at
    which the other sources would fill the remainder. The correct factor is the maximum over all prefixes.
    """
    sources, metrics = stage_with_metrics(
        sources, "weights", words=F.sum("source_size"), least=F.min("weight")
    )
    if (metrics["least"] or 0) < 0:
        raise ValueError("weights must not be negative")
    cap = col("source_size") * max_epochs
    weight = col("weight")
    order = [try_divide("source_size", "weight"), col("source")]
    ranked = running_totals(
        sources.filter(weight > 0).withColumn("cap", cap), [], order, ["cap", "weight"]
    )
    remaining_words = share * (metrics["words"] or 0) - (
        col("running_cap") - col("cap")
    )
    scale = ranked.agg(
        F.max(remaining_words / (col("total_weight") - col("running_weight") + weight))
    ).first()[0]
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * (scale or 0.0))
    )


def _compute_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Return each contributing source's word ``quota``, ``n_blocks``, and the ``draws`` needed to fill the quota."""
    size = col("source_size")
    quota = F.round("target").cast("bigint")
    n_blocks = _div(size + block_words - 1, block_words)
    n_draws = _div(quota, size) * n_blocks + _div(
        quota % size + block_words - 1, block_words
    )
    return sources.filter(quota > 0).select(
        "source",
        size,
        quota.alias("quota"),
        n_blocks.alias("n_blocks"),
        n_draws.alias("draws"),
    )


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of slots that each ``source`` fills in each ``shard``.

    Shards sample without replacement from the pooled draws of all sources. A shard's counts are therefore multinomial
    in the sources' shares, conditioned on all shards together meeting every quota.
    """
    draw_ranges = running_totals(
        quotas.select("source", "draws"), [], [col("source")], ["draws"]
    )
    first_draw = col("running_draws") - col("draws")
    last_draw = col("running_draws") - 1
    chunks = draw_ranges.withColumn(
        "bundle", explode(sequence(first_draw, last_draw, lit(_TICKETS_PER_ROW)))
    )
    draws = repartition_work_items(chunks, "bundle").withColumn(
        "ticket",
        explode(
            sequence("bundle", least(col("bundle") + _TICKETS_PER_ROW - 1, last_draw))
        ),
    )
    position = permute_index(col("ticket"), col("total_draws"), lit(seed))
    counts = draws.groupBy(_div(position, shard_blocks).alias("shard"), "source").agg(
        count("*").alias("slots")
    )
    return stage(counts, "shard-counts")


def _assign_blocks_to_slots(
    counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Number each source's slots across shards, and map them to blocks with one permutation per source and epoch."""
    shard_window = Window.partitionBy("shard")
    offsets = running_totals(counts, ["source"], [col("shard")], ["slots"]).select(
        *counts.columns,
        expr("running_slots - slots AS first_draw"),
        (F.sum("slots").over(shard_window.orderBy("source")) - col("slots")).alias(
            "first_slot"
        ),
        F.sum("slots").over(shard_window).alias("shard_size"),
    )
    draws = repartition_work_items(
        lookup_join(offsets, quotas, ["source"]), "shard", "source"
    )
    draws = draws.withColumn("nth", expr("explode(sequence(0, slots - 1))"))

    size = col("source_size")
    draw_index = col("first_draw") + col("nth")
    epoch = _div(draw_index, col("n_blocks"))
    position = draw_index % col("n_blocks")
    # A source's partial block comes last in each epoch, so the word offset of any position needs no running sum.
    full_blocks = _div(size, block_words)
    permutation_key = xxhash64(lit(seed), "source", epoch)
    block = when(
        position < full_blocks, permute_index(position, full_blocks, permutation_key)
    ).otherwise(position)
    n_words = least(
        least(size, col("quota") - epoch * size) - position * block_words,
        lit(block_words),
    )
    slot = permute_index(
        col("first_slot") + col("nth"), col("shard_size"), xxhash64(lit(seed), "shard")
    )
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source",
        epoch.alias("epoch"),
        block.alias("block"),
        n_words.alias("n_words"),
    )
