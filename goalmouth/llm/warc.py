"""Write pages to WARC archives and read them back, reassembling segmented records.

A large record is stored as a first segment plus continuation records, which may be in any file. Each file is
therefore parsed independently, and only the segments are shuffled, keyed by their origin record ID.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.llm.batches import map_rows
from goalmouth.llm.corpus import read_corpus
from goalmouth.llm.task_files import MANIFEST, attempt_name, create_file, open_file
from goalmouth.llm.warc_format import (
    FramingError,
    compressed_record,
    has_digest_mismatch,
    http_headers,
    http_payload,
    encode_chunked,
    read_records,
    parse_int64,
)
from goalmouth.operators.joins import join_grouped
from goalmouth.operators.sizes import prepare_lookup
from goalmouth.session import materialize, new_scratch_folder, materialize_as_parquet
from goalmouth.sources.commits import get_current_output, atomic_overwrite
from goalmouth.sources.files import Folder
from goalmouth.sources.source import Source

# Values defined by the WARC standard.
_HTTP_RESPONSE = "application/http; msgtype=response"
_WARC_FIELDS = "application/warc-fields"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_PAGE_ID_HEADER = "Goalmouth-Page-ID"
_HEADER_SCHEMA = "record_id string, record_type string, page_id bigint, url string, refers_to_record string"
_BODY_SCHEMA = (
    "payload binary, payload_bytes bigint, payload_digest string, fault string"
)
_SEGMENT_SCHEMA = "origin string, number bigint, total_length bigint, content_type string, stated_digest string, block binary"
_HEAD_NAMES, _BODY_NAMES = (
    [field.split()[0] for field in schema.split(",")]
    for schema in (_HEADER_SCHEMA, _BODY_SCHEMA)
)


class ArchiveLayout(NamedTuple):
    """Size thresholds, in bytes, for starting a new file, segment or HTTP chunk, and for deduplicating a payload."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 32 << 10
    chunk_bytes: int = 8 << 10
    min_revisit_bytes: int = 100


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _page_records(page: tuple, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    """Serialize a page as a revisit record, a single response record, or a segmented response with continuations."""
    page_id, url, digest, payload, original = page
    target_uri = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "")
    record_id = _record_id(page_id, url, digest)
    block = http_headers("text/html; charset=utf-8")
    common_fields = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        _PAGE_ID_HEADER: page_id,
    }
    fields |= {
        "Content-Type": _HTTP_RESPONSE,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original:
        original_id = _record_id(original["page_id"], original["url"], digest)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield compressed_record(fields, block)
        return
    block += encode_chunked(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment_number),
                **common_fields,
            }
            fields["WARC-Segment-Origin-ID"] = record_id
            fields["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(offsets) else None
            )
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield compressed_record(fields, block[offset : offset + layout.segment_bytes])


def _write_files(
    records: Iterable[bytes], output_dir: str, date: str, file_bytes: int
) -> Iterator[tuple[str, int]]:
    records = iter(records)
    for file_index, first_record in enumerate(records):
        name = (
            attempt_name(
                f"pages-{TaskContext.get().partitionId():05d}-{file_index:05d}"
            )
            + ".warc.gz"
        )
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(name),
            "WARC-Date": date,
            "WARC-Filename": name,
        }
        with create_file(f"{output_dir}/{name}") as file:
            file.write(
                compressed_record(
                    warcinfo | {"Content-Type": _WARC_FIELDS},
                    b"software: goalmouth\r\n",
                )
            )
            for record in chain([first_record], records):
                file.write(record)
                if (size := file.tell()) >= file_bytes:
                    break
        yield name, size


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured: datetime | None = None,
) -> None:
    """Write (`page_id`, `url`, `html`) rows to `folder` as .warc.gz files, atomically replacing any previous output.

    Identical payloads of at least `layout.min_revisit_bytes` are deduplicated: the page with the lowest ID is
    written as a response and the rest as revisits. Duplicates are found by digest, so payloads are not aggregated.

    Every row produces a record, including duplicate rows. Null html becomes an empty payload, null IDs sort last,
    and ties on ID are broken by URL. Spaces and control characters in a URL are percent-encoded.
    """
    spark = pages.sparkSession
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    sort_key = "struct(page_id IS NULL AS unnamed, page_id, url)"
    by_digest = pages.filter(F.length("payload") >= layout.min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(*aliased_columns(original=f"min({sort_key})", copies="count(*)"))
        .filter("copies > 1")
        .drop("copies")
    )
    deduplicated = pages.join(prepare_lookup(originals), "digest", "left").selectExpr(
        "page_id",
        "url",
        "digest",
        f"IF(original <> {sort_key}, NULL, payload)",
        f"IF(original <> {sort_key}, original, NULL)",
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (
            record for page in rows for record in _page_records(page, date, layout)
        )
        return _write_files(records, output_dir, date, layout.file_bytes)

    with atomic_overwrite(spark, folder) as run_dir:
        output_dir = Folder(spark, run_dir).full_path()
        deduplicated = deduplicated.toDF(
            "page_id", "url", "digest", "payload", "original"
        )
        map_rows(
            deduplicated, write_partition, "name string, length bigint"
        ).write.parquet(f"{output_dir}/{MANIFEST}")


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's `path`, one per task, from the `write_archives` manifest or else by a recursive listing."""
    archive_dir = Folder(spark, get_current_output(spark, folder))
    if archive_dir.exists(MANIFEST):
        manifest = spark.read.schema("name string").parquet(
            f"{archive_dir.path}/{MANIFEST}"
        )
        files = manifest.select(
            F.concat(F.lit(f"{archive_dir.full_path()}/"), "name").alias("path")
        )
    else:
        listing = spark.read.load(
            archive_dir.path,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        files = listing.select("path")
    return files.repartitionByRange(max(files.count(), 1), "path")


def _parse_body(
    block: bytes,
    content_type: str | None,
    expected_digest: str | None,
    fault: str | None,
) -> tuple:
    """Extract the payload from a complete block and verify it against the expected digest."""
    if fault:
        return None, None, None, fault
    try:
        payload = (
            http_payload(block)
            if (content_type or "").startswith("application/http")
            else block
        )
    except FramingError as error:
        return None, None, None, str(error)
    digest = hashlib.sha256(payload).hexdigest()
    is_mismatch = expected_digest != f"sha256:{digest}" and has_digest_mismatch(
        expected_digest, payload, block
    )
    return payload, len(payload), digest, "wrong_digest" if is_mismatch else None


def _map_records(
    df: DataFrame, parse: Callable, schema: str, keep_payloads: bool
) -> DataFrame:
    """Map rows to records with `parse`, nulling out payloads within the task unless `keep_payloads` is set."""
    if keep_payloads:
        return map_rows(df, parse, schema)
    payload_index = len(_HEAD_NAMES) + _BODY_NAMES.index("payload")
    return map_rows(
        df,
        lambda rows: (
            (*row[:payload_index], None, *row[payload_index + 1 :])
            for row in parse(rows)
        ),
        schema,
    )


def _parse_files(paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        with io.BufferedReader(open_file(path), 1 << 20) as file:
            stream = (
                gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file
            )
            for fields, block, fault in read_records(stream):
                record_type, record_id = fields.get("warc-type"), fields.get(
                    "warc-record-id"
                )
                if (
                    record_type
                    not in ("response", "resource", "revisit", "continuation")
                    and not fault
                ):
                    continue
                page_id, url = (
                    parse_int64(fields.get(_PAGE_ID_HEADER.lower())),
                    fields.get("warc-target-uri") or None,
                )
                header = (
                    record_id,
                    record_type,
                    page_id,
                    url,
                    fields.get("warc-refers-to"),
                )
                content_metadata = (
                    fields.get("content-type"),
                    fields.get("warc-payload-digest"),
                )
                origin_id = fields.get("warc-segment-origin-id", record_id)
                if origin_id and (
                    record_type == "continuation" or "warc-segment-number" in fields
                ):
                    segment_metadata = [
                        parse_int64(fields.get(f"warc-segment-{name}"))
                        for name in ("number", "total-length")
                    ]
                    yield *header, None, None, None, fault, origin_id, *segment_metadata, *content_metadata, block
                else:
                    body = (
                        (None, None, None, fault)
                        if record_type == "revisit"
                        else _parse_body(block, *content_metadata, fault)
                    )
                    yield *header, *body, *[None] * 6


def _reassemble_segments(segments: DataFrame, keep_payloads: bool) -> DataFrame:
    """Group segments by origin ID, sort them, and validate their numbering and total length before decoding."""
    header_struct = f"struct({', '.join(_HEAD_NAMES[1:])}, content_type, stated_digest)"
    grouped = segments.groupBy("origin").agg(
        *aliased_columns(
            first=f"max(IF(number = 1, {header_struct}, NULL))",
            copies="greatest(count_if(number = 1), 1)",
            parts="sort_array(array_distinct(collect_set(struct(number, block))))",
            total_length="max(total_length)",
            fault="max(fault)",
        )
    )
    fault_expr = """CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
        WHEN total_length IS NULL OR parts.number <> sequence(1L, size(parts)) THEN 'missing_segments'
        WHEN aggregate(parts, 0L, (total, part) -> total + length(part.block)) <> total_length THEN 'wrong_length'
    END"""

    def decode_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *header, content_type, expected_digest, blocks, copies, fault in rows:
            record = (
                *header,
                *_parse_body(b"".join(blocks), content_type, expected_digest, fault),
            )
            yield from (record for _ in range(copies))

    validated = grouped.selectExpr(
        "origin", "first.*", "parts.block AS blocks", "copies", f"{fault_expr} AS fault"
    )
    return _map_records(
        validated, decode_records, f"{_HEADER_SCHEMA}, {_BODY_SCHEMA}", keep_payloads
    )


def read_archives(
    spark: SparkSession, folder: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the response, resource and revisit records from the .warc and .warc.gz files in a folder.

    Each row has `record_id`, `record_type`, `page_id`, `url`, the `payload` with transfer encoding removed,
    `payload_bytes` and `payload_digest` (SHA-256). A revisit takes its payload from the record identified by
    `refers_to_record`, whose page ID is returned as `refers_to`. Records stored twice are not deduplicated.

    If `keep_payloads` is false, payloads are still decoded, measured and verified, but the column is null.
    This avoids an intermediate copy of the archives when only indexing or auditing them.

    Corrupt records are never dropped silently. Their `fault` is missing_segments, conflicting_segments, wrong_length,
    wrong_digest, bad_chunks, bad_http, bad_header, truncated, bad_compression or missing_original.
    """
    files = _list_archive_files(spark, folder)
    parsed = materialize_as_parquet(
        _map_records(
            files,
            _parse_files,
            f"{_HEADER_SCHEMA}, {_BODY_SCHEMA}, {_SEGMENT_SCHEMA}",
            keep_payloads,
        ),
        "warc-records",
    )
    reassembled = materialize_as_parquet(
        _reassemble_segments(parsed.filter("origin IS NOT NULL"), keep_payloads),
        "warc-reassembled",
    )
    records = (
        parsed.filter("origin IS NULL")
        .select(reassembled.columns)
        .unionByName(reassembled)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    captures = records.filter(~is_revisit)
    revisits = materialize(records.filter(is_revisit).select(*_HEAD_NAMES, "fault"))

    referenced_ids = prepare_lookup(
        revisits.selectExpr("refers_to_record AS record_id").distinct()
    )
    referenced_captures = captures.join(
        referenced_ids, "record_id", "left_semi"
    ).groupBy(F.col("record_id").alias("refers_to_record"))
    payload_aggs = [F.max(name).alias(name) for name in _BODY_NAMES[:-1]]
    originals = referenced_captures.agg(
        *payload_aggs,
        *aliased_columns(
            refers_to="min(page_id)", inherited="struct(min(fault) AS fault)"
        ),
    )
    fault = F.expr(
        "coalesce(fault, IF(inherited IS NULL, 'missing_original', inherited.fault))"
    )
    resolved = join_grouped(
        revisits, originals, ["refers_to_record"], "left"
    ).withColumn("fault", fault)
    return captures.unionByName(resolved.drop("inherited"), allowMissingColumns=True)


def page_archives(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's record type and payload metadata."""
    folder = folder or new_scratch_folder(spark, "archives")
    write_archives(read_corpus(spark, source, "pages"), folder)
    records = read_archives(spark, folder, keep_payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )
