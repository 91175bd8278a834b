"""Tests for reading and writing WARC files. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest

from goalmouth.llm.warc import (
    ArchiveLayout,
    page_archives,
    read_archives,
    write_archives,
)
from goalmouth.llm.warc_format import FramingError, has_digest_mismatch, http_payload
from goalmouth.session import create_literal_df
from tests.llm.support import make_prose, with_conflicting_columns
from tests.support import values

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"3;note=1\r\nabc\r\nA\r\n0\r\n\r\nWARC/\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"abc0\r\n\r\nWARC/"


def make_pages_df(spark, rows):
    df = create_literal_df(spark, rows, page_id="bigint", url="string", html="string")
    return with_conflicting_columns(df).repartition(2)


def record(kind, name, block=b"", **fields):
    fields = {"Type": kind, "Record_ID": name, **fields}
    header = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n" for key, value in fields.items()
    )
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def segments(name, total_length=len(CHUNKED_RESPONSE)):
    parts = [
        CHUNKED_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_RESPONSE), 8)
    ]
    records = [record("response", name, parts[0], Segment_Number=1)]
    for number, part in enumerate(parts[1:], 2):
        last_segment_fields = (
            {"Segment_Total_Length": total_length} if number == len(parts) else {}
        )
        records.append(
            record(
                "continuation",
                number,
                part,
                Segment_Origin_ID=name,
                Segment_Number=number,
                **last_segment_fields,
            )
        )
    return records


def test_chunked_encoding_is_decoded_only_when_declared():
    assert http_payload(CHUNKED_RESPONSE) == PAYLOAD
    assert (
        http_payload(b"HTTP/1.0 200 OK\n\nTransfer-Encoding: chunked\n")
        == b"Transfer-Encoding: chunked\n"
    )
    for body in (
        b"",
        b"3\r\nabc\r\n",
        b"2\r\nabc\r\n0\r\n\r\n",
        b"-1\r\n",
        b"fffffff\r\nabc",
    ):
        with pytest.raises(FramingError):
            http_payload(CHUNKED_HEADERS + body)


@pytest.mark.parametrize("label", ["md5", "sha1", "SHA-1", "sha256", "sha512"])
@pytest.mark.parametrize("spell", [base64.b16encode, base64.b32encode])
def test_verifies_third_party_digest_formats(label, spell):
    def format_digest(content):
        return f"{label}:{spell(hashlib.new(label.replace('-', ''), content).digest()).decode()}"

    assert has_digest_mismatch(format_digest(b"other"), PAYLOAD, CHUNKED_RESPONSE)
    for accepted_digest in (
        format_digest(PAYLOAD),
        format_digest(CHUNKED_RESPONSE.removeprefix(CHUNKED_HEADERS)),
        f"{label}:?",
        "unknown:00",
        None,
    ):
        assert not has_digest_mismatch(accepted_digest, PAYLOAD, CHUNKED_RESPONSE)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 24])
def test_pages_round_trip_when_segments_span_multiple_files(
    spark, tmp_path, limit_lookups, broadcast_bytes
):
    limit_lookups(broadcast_bytes)
    long_text = "é" + make_prose(3000, 1)
    embedded_record = record("response", "forged", CHUNKED_RESPONSE).decode()
    rows = [
        (5, "u", long_text),
        (3, "u", long_text),
        (3, "u", long_text),
        (None, "u", long_text),
        (6, None, None),
        (7, "a b\r\n", embedded_record),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_archives(
        make_pages_df(spark, rows),
        archive_dir,
        ArchiveLayout(file_bytes=9000, segment_bytes=501, chunk_bytes=77),
    )
    records_df = read_archives(spark, archive_dir)
    index_df = read_archives(spark, archive_dir, keep_payloads=False)
    assert Counter(values(index_df.drop("payload"))) == Counter(
        values(records_df.drop("payload"))
    )
    assert set(values(index_df, "payload")) == {None}
    actual = values(
        records_df, "page_id", "url", "payload", "record_type", "refers_to", "fault"
    )
    assert Counter(actual) == {
        (3, "u", long_text.encode(), "response", None, None): 2,
        (5, "u", long_text.encode(), "revisit", 3, None): 1,
        (None, "u", long_text.encode(), "revisit", 3, None): 1,
        (6, None, b"", "response", None, None): 1,
        (7, "a%20b%0D%0A", embedded_record.encode(), "response", None, None): 1,
    }
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    ]
    assert sum(b"WARC-Type: continuation" in content for content in file_contents) > 3


def test_revisit_records_require_payload_of_at_least_100_bytes(spark):
    texts = ["é" * 50, "é" * 50, "x" * 99, "x" * 99, None, ""]
    result_df = page_archives(
        spark,
        {
            "pages": make_pages_df(
                spark, [(page_id, "u", text) for page_id, text in enumerate(texts)]
            )
        },
    )
    payloads = [(text or "").encode() for text in texts]
    record_metadata = [("response", None), ("revisit", 0), *[("response", None)] * 4]
    expected = [
        (len(payload), hashlib.sha256(payload).hexdigest(), *metadata)
        for payload, metadata in zip(payloads, record_metadata)
    ]
    assert values(result_df.orderBy("page_id").drop("page_id", "fault")) == expected
    assert values(page_archives(spark, {"pages": make_pages_df(spark, [])})) == []


def test_reports_faults_in_corrupt_third_party_archives(spark, tmp_path):
    complete_segments = segments("whole")
    gap_segments = segments("gap")
    conflicting_segment = record(
        "continuation", 2, b"other", Segment_Origin_ID="rivals", Segment_Number=2
    )
    records = [
        *complete_segments[:4:-1],
        *gap_segments[:2],
        *gap_segments[3:],
        *segments("endless")[:-1],
        *segments("headless")[1:],
    ]
    records += [
        *segments("short", len(CHUNKED_RESPONSE) + 1),
        *segments("rivals"),
        conflicting_segment,
        record("request", "passed over"),
    ]
    records += [
        record("response", "chunks", CHUNKED_HEADERS + b"9\r\nabc"),
        record("revisit", "again", Refers_To="whole"),
    ]
    records += [
        record(
            "response", "digest", CHUNKED_RESPONSE, Payload_Digest="sha256:" + "0" * 64
        )
    ]
    records += [
        record(
            "response", "base 32", CHUNKED_RESPONSE, Payload_Digest="sha1:" + "A" * 32
        )
    ]
    records += [
        record("revisit", "orphan", Refers_To="nothing"),
        record("response", "cut", CHUNKED_RESPONSE)[:-9],
    ]
    (tmp_path / "first one.warc").write_bytes(b"".join(records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, complete_segments[:7])) + b"not gzip"
    )
    actual = values(
        read_archives(spark, str(tmp_path)), "record_id", "fault", "payload"
    )
    assert {record_id: fault or payload for record_id, fault, payload in actual} == {
        **dict.fromkeys(["whole", "again"], PAYLOAD),
        **dict.fromkeys(["gap", "endless", "headless"], "missing_segments"),
        "short": "wrong_length",
        "rivals": "conflicting_segments",
        "chunks": "bad_chunks",
        **dict.fromkeys(["digest", "base 32"], "wrong_digest"),
        "orphan": "missing_original",
        "cut": "truncated",
        None: "bad_compression",
    }
    assert len(actual) == 13
