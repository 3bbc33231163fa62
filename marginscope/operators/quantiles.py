"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    sort_array,
    when,
)

from marginscope.functions import measures
from marginscope.functions.columns import with_hash_prefix
from marginscope.operators.joins import lookup_join
from marginscope.operators.ranking import running_totals
from marginscope.sources.scratch import stage_with_metrics


@dataclass(frozen=True)
class Quantile:
    """The value at index ``fraction * (n - 1)`` of n sorted values, using linear interpolation or the lower value."""

    fraction: float
    interpolated: bool = True

    def among(self, size: Column, value_at: Callable[[Column], Column]) -> Column:
        # Use a single division of integers so that whole-number positions have no floating-point error.
        fraction = Fraction(str(self.fraction))
        position = (size.cast("bigint") - 1) * fraction.numerator / fraction.denominator
        lower_value = value_at(floor(position))
        if not self.interpolated:
            return lower_value
        return lower_value + (value_at(ceil(position)) - lower_value) * (
            position - floor(position)
        )

    def of_sorted(self, values: Column) -> Column:
        """Return the quantile of a sorted array, or null if the array is empty."""
        return self.among(
            F.size(values), lambda position: get(values, position.cast("int"))
        )


LOWER_MEDIAN = Quantile(0.5, interpolated=False)


def group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    totals: Sequence[str] = (),
    max_array_size: int = 100_000,
) -> DataFrame:
    """Return one row per group with ``row_count``, the sums of ``totals`` and the named quantiles of a non-null column.

    Spark's built-in exact percentile holds an entire group in memory. To avoid that, groups are counted first, and
    only those with at most ``max_array_size`` rows are sorted as arrays. Larger groups are reduced to counts per
    distinct value, and their cumulative counts are computed across many tasks.
    """
    group_sizes = rows.groupBy(*keys).count()
    large_groups, metrics = stage_with_metrics(
        group_sizes.filter(col("count") > max_array_size),
        "large-groups",
        groups=count("*"),
    )
    if not metrics["groups"]:
        return _quantiles_by_sorting(rows, keys, value_col, quantiles, totals)
    small_group_rows, large_group_rows = (
        lookup_join(rows, large_groups, keys, how) for how in ("left_anti", "left_semi")
    )
    small_group_stats = _quantiles_by_sorting(
        small_group_rows, keys, value_col, quantiles, totals
    )
    return small_group_stats.unionByName(
        _quantiles_by_counting(large_group_rows, keys, value_col, quantiles, totals)
    )


def _quantiles_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    totals: Sequence[str],
) -> DataFrame:
    # Partial aggregation of collect_list does not reduce shuffle size, so repartition the raw rows first.
    grouped = (
        rows.repartition(*keys)
        .groupBy(*with_hash_prefix(*keys))
        .agg(
            measures.row_count(),
            *measures.sum_columns(*totals),
            sort_array(collect_list(value_col)).alias("_all"),
        )
    )
    quantile_cols = {
        name: quantile.of_sorted(col("_all")) for name, quantile in quantiles.items()
    }
    return grouped.withColumns(quantile_cols).select(
        *keys, "row_count", *totals, *quantiles
    )


def _quantiles_by_counting(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    totals: Sequence[str],
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.min(when(col("running_copies") > position, col(value_col)))

    value_counts = rows.groupBy(*keys, value_col).agg(
        measures.row_count("copies"), *measures.sum_columns(*totals)
    )
    cumulative_counts = running_totals(
        value_counts, keys, [asc(value_col)], ["copies"]
    ).withColumnRenamed("total_copies", "row_count")
    quantile_cols = (
        quantile.among(col("row_count"), value_at).alias(name)
        for name, quantile in quantiles.items()
    )
    return cumulative_counts.groupBy(*keys, "row_count").agg(
        *measures.sum_columns(*totals), *quantile_cols
    )
