"""Tests for reading and writing WARC files. All archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from fundmill.llm.warc import build_archive_index, read_warc, write_warc
from tests.comparing import values
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)


def record(payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: {'long ' * 300}\r\n folded\r\ncontent-length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path):
    rng, expected = random.Random(17), []
    embedded_record = record(b"forged")
    for file_name, encode in {
        "plain 1%.warc": bytes,
        "zipped.warc.gz": lambda data: gzip.compress(data, 0),
    }.items():
        # Some embedded records are consecutive, and one ends exactly where its enclosing record ends.
        payload_cases = [
            b"",
            b"WARC/1.1\r\n",
            embedded_record * 6,
            embedded_record[:-4],
            gzip.compress(embedded_record) * 3,
            rng.randbytes(9000),
        ]
        payloads = payload_cases + rng.choices(payload_cases, k=10)
        records = [encode(record(payload)) for payload in payloads]
        (tmp_path / file_name).write_bytes(b"".join(records))
        expected += zip(
            [file_name[-2:]] * len(records),
            accumulate(map(len, records), initial=0),
            payloads,
            strict=False,
        )
    records_df = read_warc(spark, str(tmp_path), split_bytes=4001)
    assert values(records_df, "right(file, 2)", "offset", "payload") == sorted(expected)


def test_truncated_archive_fails_in_strict_mode_and_returns_preceding_records_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") + b"lost")[:-6]
    )
    with pytest.raises(
        PythonException, match=f"damaged at byte {len(record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert values(read_warc(spark, str(tmp_path), strict=False), "payload") == [
        b"whole"
    ]


def test_pages_round_trip(spark, frame, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], record(b"forged").decode(), "\r\n\r\n"]
    pages_df = frame(
        PAGES_SCHEMA,
        [
            (page_id, f"http://a.test/é\r\n{page_id}", html)
            for page_id, html in enumerate(texts)
        ],
    )
    write_warc(
        with_conflicting_columns(pages_df, "payload", "sha1", "revisit"),
        str(tmp_path / "out"),
        CAPTURED_AT,
    )
    fields = (
        f"fields['{name}']"
        for name in ("page-id", "warc-target-uri", "warc-date", "warc-payload-digest")
    )
    assert values(read_warc(spark, str(tmp_path / "out")), *fields, "payload") == [
        (
            str(n),
            f"http://a.test/é%0D%0A{n}",
            "2025-01-02T00:00:00Z",
            f"sha1:{payload_length_and_digest(html)[1]}",
            html.encode(),
        )
        for n, html in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("min_revisit_bytes", "second_empty"),
    [(0, ("revisit", 1)), (4, ("response", None))],
)
def test_duplicate_payloads_are_written_as_revisit_records(
    spark, frame, tmp_path, min_revisit_bytes, second_empty
):
    rows = [
        (None, None, "copy"),
        (1, None, None),
        (2, "u", ""),
        (3, "u", "copy"),
        (3, "u", "copy"),
        (4, "v", "copy"),
    ]
    write_warc(
        frame(PAGES_SCHEMA, rows[::-1]),
        str(tmp_path / "out"),
        CAPTURED_AT,
        min_revisit_bytes,
    )
    types_and_refs = [
        ("revisit", 3),
        ("response", None),
        second_empty,
        ("response", None),
        ("response", None),
        ("revisit", 3),
    ]
    expected = [
        (page_id, *payload_length_and_digest(html), *type_and_ref)
        for (page_id, _, html), type_and_ref in zip(rows, types_and_refs, strict=True)
    ]
    assert (
        values(build_archive_index(read_warc(spark, str(tmp_path / "out")))) == expected
    )


def test_empty_table(spark, frame, tmp_path):
    write_warc(frame(PAGES_SCHEMA, []), str(tmp_path / "out"), CAPTURED_AT)
    assert values(build_archive_index(read_warc(spark, str(tmp_path / "out")))) == []
