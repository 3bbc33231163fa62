"""Test that indexing a directory shuffles one row per file and month, regardless of input row count."""

from __future__ import annotations

from marginscope.sources import Tables
from marginscope.sources.records import FileMetadataCache
from tests.support import fact_of, rows_of, count_shuffled_rows, make_sale


def test_month_indexing_does_not_shuffle_fact_rows(spark, tmp_path, monkeypatch):
    fact_dir = str(tmp_path / "margins")
    fact_of(spark, [make_sale(f"2026-02-{i % 5 + 1:02}") for i in range(500)]).coalesce(
        1
    ).write.parquet(fact_dir)
    shuffled_row_counts = []
    original_add = FileMetadataCache.add
    monkeypatch.setattr(
        FileMetadataCache,
        "add",
        lambda cache, df: shuffled_row_counts.append(count_shuffled_rows(df))
        or original_add(cache, df),
    )
    assert rows_of(Tables(spark, margin_fact=fact_dir).index_months()) == [
        ("2026-02", 1, 1, 500, 5)
    ]
    assert 0 < sum(shuffled_row_counts) < 20
