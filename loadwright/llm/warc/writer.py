"""Write pages to WARC archives with Spark's built-in writer, which supports any file system and task retries."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
)

from loadwright.files import Location
from loadwright.llm.text.batches import rebatch_by_size
from loadwright.llm.warc.framing import encode_http_response, encode_record
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.scratch import snapshot, temporary_scratch

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F<>]")
NUL = "\0"


def write_warc(
    pages: DataFrame,
    output_dir: Location,
    encoder: RecordEncoder | None = None,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 50_000,
) -> None:
    """Write a WARC record for each row of `pages` (`page_id`, `url`, `html`), with the UTF-8 HTML as its payload.

    The `*.warc.gz` files go to a new directory that is published only once all are complete. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the lowest ID (nulls last) is written as a response record,
    and its duplicates as revisit records that refer to it.

    Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and characters that would break a
    header are percent-encoded. Duplicate rows produce identical records. Other columns are ignored.
    """
    encoder = encoder or RecordEncoder()
    with temporary_scratch(), output_dir.publishing() as staging_dir:
        members = _with_originals(pages, min_revisit_bytes).mapInArrow(
            encoder.encode, "value binary"
        )
        writer = members.select(col("value").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            staging_dir.path, "none", lineSep=NUL
        )
        for part in staging_dir.glob("part-*.txt"):
            part.move_to(staging_dir / part.name.replace(".txt", ".warc.gz"))


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each page's payload `digest`, record `identity` and, for duplicate payloads, the `original` record's ID."""
    payloads = repartition_small_scan(
        pages.select("page_id", "url", coalesce("html", lit("")).alias("text"))
    )
    record_id = md5(to_json(struct("page_id", "url", "digest")))
    hashed_df = payloads.withColumn("digest", sha2("text", 256)).withColumn(
        "identity", record_id
    )
    original_id = F.min(struct(isnull("page_id"), "page_id", "identity"))["identity"]
    originals = (
        hashed_df.where(octet_length("text") >= min_bytes)
        .groupBy("digest")
        .agg(original_id.alias("original"), count("*").alias("pages"))
    )
    return hashed_df.join(
        snapshot(originals.where("pages > 1").drop("pages")).rows, "digest", "left"
    )


@dataclass(frozen=True)
class RecordEncoder:
    """Encodes pages as WARC records, each compressed as a separate gzip member.

    Payloads larger than `chunk_bytes` use chunked transfer encoding. Blocks larger than `segment_bytes` are split
    into continuation records, which may be written to the next archive.
    """

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    compression_level: int = 3
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = f"{self.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        for batch in rebatch_by_size(batches):
            members = [
                self._member(record)
                for page in batch.to_pylist()
                for record in self._records(page, date)
            ]
            yield pa.record_batch({"value": members})

    def _member(self, record: bytes) -> bytes:
        """Compress `record` as a gzip member, omitting the final zero byte that the writer adds as a line separator.

        That byte is the most significant byte of the gzip size field. If it is nonzero, an empty member is appended
        so that the output still ends in zero.
        """
        member = gzip.compress(record, self.compression_level, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def _records(self, page: dict, date: str) -> Iterator[bytes]:
        record_id = uuid.UUID(page["identity"])
        common_headers = {
            "WARC-Date": date,
            "WARC-Target-URI": UNSAFE_IN_URL.sub(
                lambda match: quote(match[0]), page["url"] or "about:blank"
            ),
        }
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<{record_id.urn}>",
            **common_headers,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }
        http_head, http_body = encode_http_response(
            page["text"].encode(), self.chunk_bytes
        )
        if page["original"] not in (None, page["identity"]):
            reference = {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": f"<{uuid.UUID(page['original']).urn}>",
            }
            yield encode_record(
                headers | {"WARC-Type": "revisit"} | reference, http_head
            )
            return

        block = http_head + http_body
        if len(block) <= self.segment_bytes:
            yield encode_record(headers, block)
            return
        yield encode_record(
            headers | {"WARC-Segment-Number": 1}, block[: self.segment_bytes]
        )
        for segment_number, start in enumerate(
            range(self.segment_bytes, len(block), self.segment_bytes), 2
        ):
            continuation_headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid5(record_id, str(segment_number)).urn}>",
                **common_headers,
                "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + self.segment_bytes >= len(block) else None
                ),
            }
            yield encode_record(
                continuation_headers, block[start : start + self.segment_bytes]
            )
