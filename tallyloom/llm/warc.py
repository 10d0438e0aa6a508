"""Write web pages to WARC archives and read them back, reassembling segmented records.

A large record is stored as a first segment plus continuation records, which may be in any file.
The reader decodes unsegmented records without a shuffle. Only segments are repartitioned by origin
ID and sorted by segment number. The reader then validates the total length, decodes the chunked
transfer encoding and verifies the payload digest.
"""

from __future__ import annotations

import gzip
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby, repeat
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.folders import list_names, rename, validate_output_paths
from tallyloom.llm.frames import (
    join_materialized,
    saved,
    scratch_tables,
    unique_column_name,
    with_lookup_struct,
)
from tallyloom.llm.warc_format import (
    CorruptRecordError,
    encode_chunked,
    matches_digest,
    parse_int_field,
    parse_fields,
    serialize_record,
    split_archive,
    split_response,
)
from tallyloom.llm.workers import map_large_rows

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, refers_to string, "
    "n_segments int, payload binary, fault string"
)

_SEGMENT_SCHEMA = (
    "origin string, number bigint, total bigint, head string, block binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
# Pages are large rows, so even this many duplicates make a hot key that is split across tasks.
_HOT_KEY_PAGES = 2_000
# On an object store a rename is a copy, so it is I/O-bound.
_MAX_CONCURRENT_RENAMES = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size settings. A file holds at most ``file_records`` times ``segment_bytes``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated.
    """

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    file_records: int = 4096
    revisit_bytes: int = 100
    compression_level: int = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new ``folder``.

    Among pages with identical payloads, the one with the smallest key is written as a response and
    the rest as revisits of it. Rows tied for that key, such as duplicates, are all responses, and
    null keys sort last. A null payload is written as empty and a null URL as ``about:blank``. The
    key is stored in the ``Page-ID`` field. Each record is a separate gzip member, and Spark commits
    the files, so task retries do not produce duplicates.
    """
    spark = pages.sparkSession
    validate_output_paths(spark, folder)
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    content = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages_df = pages.select(
        F.col(key_col), F.col(url_col).cast("binary"), content, F.sha2(content, 256)
    )
    pages_df = pages_df.toDF("id", "url", "payload", "digest")

    def encode_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page in rows:
            for record in _serialize_page(
                *page, layout, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
            ):
                yield (_gzip_without_trailing_zero(record, layout.compression_level),)

    with scratch_tables(spark) as save:
        originals = save(
            pages_df.filter(F.length("payload") >= layout.revisit_bytes)
            .groupBy("digest")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .filter("copies > 1")
            .drop("copies"),
            "originals",
        )
        original_id = F.when(~F.equal_null("id", "first_id"), F.col("first_id")).cast(
            "string"
        )
        deduped = join_materialized(
            pages_df, originals, "digest", "left", _HOT_KEY_PAGES
        ).select(
            F.col("id").cast("string"),
            "url",
            F.when(original_id.isNull(), F.col("payload")).alias("payload"),
            "digest",
            original_id.alias("original"),
        )
        # The text writer leaves bytes unchanged, and its separator restores the trailing zero byte.
        lines = map_large_rows(deduped, encode_pages, "line binary").select(
            F.col("line").cast("string")
        )
        lines.write.options(lineSep="\0", maxRecordsPerFile=layout.file_records).text(
            folder, compression="none"
        )
    _rename_archive_files(spark, folder)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per logical record.

    The schema is ``RECORD_SCHEMA``. ``payload`` is the transfer-decoded body for HTTP messages, the
    whole block for other records, and null for revisits. A corrupt record has a null payload and an
    error message in ``fault``. A corrupt file yields the records before the corruption, then one
    such error row. Duplicate records are preserved. Each file must be smaller than 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = (
        map_large_rows(files, _parse_segments, _SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    unsegmented = map_large_rows(files, _parse_unsegmented_records, RECORD_SCHEMA)
    return unsegmented.union(
        map_large_rows(segments, _reassemble_records, RECORD_SCHEMA)
    )


def with_original(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record that each revisit refers to.

    The struct is null for other record types and when the referenced record is missing. ``records``
    is scanned several times, so it should be materialized.
    """
    lookup_col = unique_column_name(records, "_target")
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    targets = saved(
        records.filter(F.col("record_type") != "revisit")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(F.max(F.struct(*columns)).alias("values")),
        "revisited",
    )
    joined = with_lookup_struct(records, "refers_to", targets, "record_id", lookup_col)
    original = F.when(F.col("record_type") == "revisit", F.col(lookup_col)["values"])
    return joined.withColumn("original", original).drop(lookup_col)


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Rename the files committed by the text writer from ``.txt`` to ``.warc.gz``."""

    def rename_file(name: str) -> None:
        rename(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_file, list_names(spark, folder)))


def _serialize_page(
    page_id: str | None,
    url: bytes | None,
    payload: bytes | None,
    digest: str,
    original_id: str | None,
    layout: ArchiveLayout,
    date: str,
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, a response record or a segmented response."""
    record_id = _record_id(page_id, digest)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", _URL_SAFE_CHARACTERS),
    }
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id and quote(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
        yield serialize_record(fields | revisit_fields, _RESPONSE_HEADER)
        return

    block = _RESPONSE_HEADER + encode_chunked(payload, layout.chunk_bytes)
    size = layout.segment_bytes
    segment_fields = {"WARC-Segment-Number": 1} if len(block) > size else {}
    yield serialize_record(fields | segment_fields, block[:size])
    for segment_number, start in enumerate(range(size, len(block), size), start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield serialize_record(continuation_fields, block[start : start + size])


def _record_id(*parts: object) -> str:
    """Build a deterministic ID, so revisits can derive their original's ID and retries match."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed length. If that byte is
    nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the ID of a segment's logical record, or None if the record is not a segment."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id", fields.get("warc-record-id", ""))


def _parse_unsegmented_records(files: Iterator[tuple]) -> Iterator[tuple]:
    for (content,) in files:
        try:
            for _, fields, block in split_archive(content):
                if _segment_origin_id(fields) is None:
                    yield _decode_record(fields, 1, block)
        except CorruptRecordError as error:
            yield _build_row({}, 0, None, str(error))


def _parse_segments(files: Iterator[tuple]) -> Iterator[tuple]:
    for (content,) in files:
        try:
            for header, fields, block in split_archive(content):
                if (origin_id := _segment_origin_id(fields)) is not None:
                    number = parse_int_field(fields, "warc-segment-number")
                    yield origin_id, number, parse_int_field(
                        fields, "warc-segment-total-length"
                    ), header, block
        except CorruptRecordError:
            # _parse_unsegmented_records reports this error.
            continue


def _reassemble_records(sorted_segments: Iterator[tuple]) -> Iterator[tuple]:
    by_origin = groupby(sorted_segments, key=lambda segment: segment[0])
    return chain.from_iterable(
        _merge_segments(origin_id, segments) for origin_id, segments in by_origin
    )


def _merge_segments(origin_id: str, segments: Iterable[tuple]) -> Iterator[tuple]:
    """Reassemble one record from its segments and yield it once per copy of its first segment."""
    header_counts = Counter()
    blocks = {}
    total_length = None
    error = None
    for _, number, total_length, header, block in segments:
        if number == 1:
            header_counts[header] += 1
        if blocks.setdefault(number, block) != block:
            error = "conflicting segments"
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        error = "missing segments"
    elif total_length != sum(map(len, blocks.values())):
        error = "wrong total length"

    merged = b"".join(blocks.values())
    for header, copies in (
        header_counts or {f"WARC-Record-ID: {origin_id}": 1}
    ).items():
        fields, count = parse_fields(header), len(blocks)
        row = (
            _build_row(fields, count, None, error)
            if error
            else _decode_record(fields, count, merged)
        )
        yield from repeat(row, copies)


def _decode_record(fields: dict[str, str], num_segments: int, block: bytes) -> tuple:
    """Extract the payload from a complete block and verify its digest."""
    if fields.get("warc-type") == "revisit":
        return _build_row(fields, num_segments, None, None)
    raw_body = payload = block
    if fields.get("content-type", "").startswith("application/http"):
        try:
            raw_body, payload = split_response(block)
        except CorruptRecordError as error:
            return _build_row(fields, num_segments, None, str(error))
    digest = fields.get("warc-payload-digest", "")
    # Some crawlers compute the digest before decoding the chunked transfer encoding.
    if not (matches_digest(payload, digest) or matches_digest(raw_body, digest)):
        return _build_row(fields, num_segments, None, "wrong payload digest")
    return _build_row(fields, num_segments, payload, None)


def _build_row(
    fields: dict[str, str], num_segments: int, payload: bytes | None, error: str | None
) -> tuple:
    names = (
        "warc-record-id",
        "warc-type",
        "page-id",
        "warc-target-uri",
        "warc-refers-to",
    )
    return (*map(fields.get, names), num_segments, payload, error)
