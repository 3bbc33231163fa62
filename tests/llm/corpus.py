"""Helpers for small test corpora. All texts, pages and chat turns are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from tests.support import assert_same_rows, rows_of, create_df

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "start",
    "spans",
    "n_words",
    "rejected_by",
    "fingerprint",
    "digest",
    "_key",
    "a.b",
)

_COLUMNS = {
    "documents": {
        "doc_id": LongType,
        "text": StringType,
        "source": StringType,
        "n_chars": LongType,
    },
    "benchmark": {"item_id": LongType, "text": StringType},
    "pages": {"page_id": LongType, "url": StringType, "html": StringType},
    "conversations": {
        "conv_id": LongType,
        "turn": LongType,
        "role": StringType,
        "text": StringType,
    },
}
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tas",
    "vu",
    "é",
    "ßo",
    "chi",
    "dor",
    "pel",
    "an",
)


def make_prose(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(("the", "of", "and", "to", "in", "is", "that", "with"))
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return "".join(
        random_word() + rng.choices((" ", ". ", ".\n"), (90, 8, 2))[0]
        for _ in range(n_words)
    ).strip()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet with ``CONFLICTING_COLUMNS`` added, and return the directory."""
    for name, columns in _COLUMNS.items():
        schema = StructType()
        for column, data_type in {
            **columns,
            **dict.fromkeys(CONFLICTING_COLUMNS, StringType),
        }.items():
            schema.add(column, data_type())
        rows = [
            {**dict(zip(columns, row)), **dict.fromkeys(CONFLICTING_COLUMNS, "mine")}
            for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def rows_in(corpus_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_corpus_sql(
    result_df: DataFrame, corpus_dir: str, query: str
) -> None:
    with duckdb.connect() as connection:
        for name, columns in _COLUMNS.items():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM '{corpus_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(rows_of(result_df), cursor.fetchall())


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, duplicate rows and IDs, and a skewed group
    containing a third of the rows."""
    shared_text = make_prose(70, 1)
    question = make_prose(30, 2)
    long_text = make_prose(120_000, 3)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two\xa0WORDS \x1c\x85\x00 İÉ 😀",
        "a" * 1000,
        "ab cd " * 300,
        f"{long_text} {shared_text} {question} {long_text[5000:6000]}",
        make_prose(900, 4),
        make_prose(900, 4) + " tail",
        make_prose(900, 4).upper(),
        f"{make_prose(60, 5)}\n{question.upper()}",
        f"{make_prose(2000, 6)} {question}",
        "same line\n\n \nsame line\nsame line \n \n" + make_prose(60, 7),
        " | ".join(make_prose(80, 8).split()),
        f"MIT license; cc-by CC\nBY-NC {make_prose(80, 9)} the GNU General Public\nLicense, not Apache's license, apache",
        "License. " + make_prose(55, 10),
        *(
            f"{make_prose(60, seed)} {shared_text} {make_prose(20, -seed)}"
            for seed in range(20, 26)
        ),
        *[make_prose(100, 11)] * 12,
    ]
    sources = ("web", "web", "Zed", "é", "web", None, "", "😀", "￿")
    documents = [
        (100 - i, text, sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    documents += [
        (None, make_prose(70, 12), "web", None),
        (None, make_prose(100, 11), "web", None),
        (-5, None, "void", None),
    ]
    documents += [(7, make_prose(70, 13), "web", 1)] * 2 + [
        (7, make_prose(70, 14), "web", 1)
    ]

    html = f"<p>{make_prose(300, 15)}</p>"
    embedded_warc_record = "WARC/1.1\r\nWARC-Type: response\r\nX-Page-ID: 99\r\nContent-Length: 2\r\n\r\nno\r\n\r\n"
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id in (3, 9, 9, 4, None)
    ]
    pages += [
        (10, None, None),
        (11, "", ""),
        (12, "http://example.org/\r\n\r\nWARC/1.1", embedded_warc_record * 30),
    ]
    pages += [
        (13, "é", "é" * 500),
        (14, "é", "é" * 500),
        (15, "x", "x" * 999),
        (16, "x", "x" * 999),
    ]
    pages += [(17, "long", long_text), (17, "other", "<p>same id</p>")]

    base_turns = [
        (0, "user", "hello"),
        (1, "assistant", "hi"),
        (2, "user", "more"),
        (3, "assistant", "sure"),
    ]
    conversations = [
        (size, *message) for size in (1, 2, 3, 4) for message in base_turns[:size]
    ]
    conversations += [
        (5, 10 * turn + 1, role, text) for turn, role, text in base_turns * 2
    ]
    conversations += [
        (6, None, None, None),
        (6, 0, "assistant", "b"),
        (6, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    conversations += [
        (7, 0, "user", "hello"),
        (7, 1, "assistant", long_text),
        (8, 0, "assistant", "hello"),
    ]

    benchmark = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Tail!"),
        (3, None),
        (4, "?!"),
        (None, "one"),
    ]
    benchmark += [(5, "apache license"), (6, "ab cd " * 10)]
    return {
        "documents": documents,
        "pages": pages,
        "conversations": conversations,
        "benchmark": benchmark,
    }
