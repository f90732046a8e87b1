"""Read captures from WARC archives. Files are streamed record by record, and only segmented records are shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadwright.llm.text.batches import BATCH_BYTES
from loadwright.llm.warc.framing import (
    RECORD_BOUNDARY,
    extract_http_payload,
    parse_records,
)
from loadwright.operators.skew import lookup_join

HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}
METADATA_COLUMNS = ("archive", *HEADER_FIELDS)
CAPTURE_SCHEMA = pa.schema(
    {**dict.fromkeys([*METADATA_COLUMNS, "fault"], pa.string()), "payload": pa.binary()}
)
SEGMENT_SCHEMA = pa.schema(
    [
        *CAPTURE_SCHEMA,
        *((name, pa.string()) for name in ("origin", "number", "total_length")),
    ]
)
ROWS_PER_BATCH = 2_000


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the gzipped or uncompressed archives at `path`, returning one row per logical record.

    Each row has its `archive`, the `HEADER_FIELDS` as strings, and a `payload`: the de-chunked HTTP body, or the whole
    block for non-HTTP records. Corrupt records are kept, with a null payload and one of these error codes in `fault`:
    bad_header, truncated, bad_length, missing_segment, conflicting_segments, wrong_total_length, bad_chunking.
    Segments can appear in any order and in any of the archives, and identical segments are deduplicated.

    Large uncompressed files are split across tasks at record boundaries. A record whose content contains the boundary
    delimiter right at an input split is reported as truncated; this cannot happen with gzipped files.
    """
    fragments = spark.read.text(path, lineSep=RECORD_BOUNDARY.decode()).select(
        col("_metadata.file_path").alias("archive"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary"),
    )
    unsegmented = fragments.mapInArrow(
        _parse_unsegmented_records, from_arrow_schema(CAPTURE_SCHEMA)
    )
    segments = fragments.mapInArrow(_parse_segments, from_arrow_schema(SEGMENT_SCHEMA))
    return unsegmented.union(
        _reassemble_segments(segments).mapInArrow(
            _decode_batches, from_arrow_schema(CAPTURE_SCHEMA)
        )
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the response that each revisit refers to, or null if not found."""
    responses = captures.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record")
    )
    originals = responses.agg(F.max(struct(*columns)).alias("original"))
    return lookup_join(captures, originals, ["refers_to_record"], "left")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate the blocks for each origin id in segment order, and validate the result against the total length."""
    part = struct(col("number").try_cast("int").alias("number"), "payload")
    records = segments.groupBy("origin").agg(
        min_by(struct(*METADATA_COLUMNS), struct(part["number"], "archive")).alias(
            "first"
        ),
        sort_array(collect_set(part)).alias("parts"),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
        F.min("fault").alias("fault"),
    )
    segment_numbers = col("parts.number")
    segment_count = size("parts")
    block = array_join(col("parts.payload").cast("array<string>"), "").cast("binary")
    error_code = (
        when(
            size(array_distinct(segment_numbers)) < segment_count,
            "conflicting_segments",
        )
        .when(
            (segment_numbers != sequence(lit(1), segment_count))
            | isnull("total_length"),
            "missing_segment",
        )
        .when(length("payload") != col("total_length"), "wrong_total_length")
    )
    return records.withColumn("payload", block).select(
        "first.*", coalesce("fault", error_code).alias("fault"), "payload"
    )


def _records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], dict]]:
    """Yield each record's fields and row, with the raw block as `payload`. A task reads a file's fragments in order."""
    fragments = (
        fragment
        for batch in batches
        for fragment in zip(*batch.to_pydict().values(), strict=True)
    )
    for (archive, _), split_fragments in groupby(fragments, itemgetter(0, 1)):
        for fields, block, error_code in parse_records(
            map(itemgetter(2), split_fragments)
        ):
            row = {name: fields.get(header) for name, header in HEADER_FIELDS.items()}
            yield fields, row | {
                "archive": archive,
                "fault": error_code,
                "payload": block,
            }


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the record id of a segmented record's first segment, or None if the record is not segmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _parse_unsegmented_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            _decode_row(row)
            for fields, row in _records(batches)
            if not _get_segment_origin_id(fields)
        ),
        CAPTURE_SCHEMA,
    )


def _parse_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_segment_rows() -> Iterator[dict]:
        for fields, row in _records(batches):
            if origin_id := _get_segment_origin_id(fields):
                segment_number = fields["warc-segment-number"]
                total_length = fields.get("warc-segment-total-length")
                yield row | {
                    "origin": origin_id,
                    "number": segment_number,
                    "total_length": total_length,
                }

    return _to_record_batches(iter_segment_rows(), SEGMENT_SCHEMA)


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (_decode_row(row) for batch in batches for row in batch.to_pylist()),
        CAPTURE_SCHEMA,
    )


def _decode_row(row: dict) -> dict:
    if row["fault"]:
        return row | {"payload": None}
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return row
    payload = extract_http_payload(row["payload"])
    return row | {
        "payload": payload,
        "fault": "bad_chunking" if payload is None else None,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"")
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
