"""Write web pages to WARC with payload deduplication, and build a page index from the archived records."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha1, struct, unhex, when
from pyspark.sql.types import DataType

from marginscope.llm.batches import Columns, split_batches_by_bytes, map_batches
from marginscope.llm.columns import utf8
from marginscope.llm.warc_format import encode_record
from marginscope.llm.warc_reader import resolve_path
from marginscope.operators.joins import lookup_join
from marginscope.sources.files import SharedPath
from marginscope.sources.scratch import stage

_PAGE_ID_FIELD = "X-Page-ID"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return each file's ``path`` and ``length``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits. Null ids sort first, and rows tied for the largest id are all responses. Null
    html becomes an empty payload, a null url is omitted, and other columns are ignored. Empty input writes no files.
    Each page must fit in a single task. ``date`` defaults to the current time.

    Each task writes one temporary file and renames it on completion, so a retried task overwrites its own output.
    File names are unique per call, so existing files in ``output_dir`` are never modified.
    """
    output_uri = SharedPath(pages.sparkSession, output_dir).qualified()
    name_template = f"pages-{uuid.uuid4().hex}-{{:05}}.warc{'.gz' if compress else ''}"
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            page
            for batch in split_batches_by_bytes(batches, 2**22)
            for page in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        task, (filesystem, dir_path) = TaskContext.get(), resolve_path(output_uri)
        file_name = name_template.format(task.partitionId())
        temp_path = f"{dir_path}/.{file_name}.attempt-{task.taskAttemptId()}"
        filesystem.create_dir(dir_path)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            length = sum(
                file.write(_record(page, timestamp, compress))
                for page in chain([first_row], rows)
            )
        filesystem.move(temp_path, f"{dir_path}/{file_name}")
        yield {"path": [f"{output_uri}/{file_name}"], "length": [length]}

    return stage(
        map_batches(
            _with_originals(pages, min_revisit_bytes),
            "path string, length long",
            write_partition,
        ),
        "archives",
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the id and url of the page that each duplicate refers to.

    Duplicates are identified by digest without the html, then joined back per page so that copies of one payload do
    not skew a single task. Payloads smaller than ``min_bytes`` skip both steps.
    """
    pages = pages.select("page_id", "url", utf8("html").alias("text")).withColumn(
        "digest", unhex(sha1("text"))
    )
    large_df = pages.filter(F.length("text") >= min_bytes)
    small_df = pages.filter(F.length("text") < min_bytes)
    digests = stage(large_df.drop("text"), "payload-digests")
    originals = digests.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original")
    )
    revisits = lookup_join(digests.drop("url"), originals, ["digest"]).filter(
        "NOT page_id <=> original.page_id"
    )
    revisits = stage(revisits.distinct(), "revisits")
    return lookup_join(large_df, revisits, ["digest", "page_id"]).unionByName(
        small_df, allowMissingColumns=True
    )


def _record(page: dict[str, Any], timestamp: str, compress: bool) -> bytes:
    def make_record_id(row: dict[str, Any]) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'], page['digest']))).urn}>"

    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": timestamp,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        _PAGE_ID_FIELD: None if page["page_id"] is None else str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["text"])).encode()
    if not original:
        return encode_record(fields, http_header + page["text"], compress)
    fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = make_record_id(original)
    fields["WARC-Refers-To-Target-URI"] = original["url"]
    fields["WARC-Refers-To-Date"] = timestamp
    return encode_record(fields, http_header, compress)


def build_page_index(
    records: DataFrame, id_type: DataType | str = "bigint"
) -> DataFrame:
    """Return one row per archived page record from ``read_warc``, with ``page_id`` cast to ``id_type``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the payload that was read. A revisit inherits
    them from the response whose ``page_id`` is in ``refers_to``; they are null if that response is not in ``records``.
    """
    fields = col("fields")
    record_stats = records.select(
        fields[_PAGE_ID_FIELD.lower()].cast(id_type).alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("holder"),
        fields["warc-target-uri"].alias("url"),
    )
    record_stats = stage(record_stats, "records")
    responses = record_stats.filter("record_type = 'response'").select(
        "holder", col("page_id").alias("holder_id"), "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(
        record_stats.drop("payload_bytes", "payload_digest"),
        responses.distinct(),
        ["holder"],
    )
    refers_to = when(col("record_type") == "revisit", col("holder_id")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )
