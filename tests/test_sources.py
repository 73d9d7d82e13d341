"""Tests for bronze ingestion and retention. All deliveries are synthetic, and some are intentionally malformed."""

import json
import random
from datetime import date

import pytest

from fundmill.plans.conform_jobs import conform_asset
from fundmill.sources.raw import RawSource
from fundmill.sources.retention import RetentionPolicy, raw_retention_sweep
from fundmill.sources.schemas import ASSETS, TRANSACTIONS
from fundmill.warehouse.layout import archive_table_name
from tests.comparing import values
from tests.deliveries import asset

COLUMNS = ASSETS.delivered_columns
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "a",
    "0",
    "#",
    "é",
    "🙂",
    "\u2028",
    "\ufeff",
    "null",
    "\\N",
]


@pytest.fixture
def records() -> list[tuple]:
    rng = random.Random(5)

    def random_value() -> str | None:
        return (
            None
            if rng.random() < 0.15
            else "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))
        )

    return [
        (f"r{number:04}", "B1", *(random_value() for _ in ASSETS.payload))
        for number in range(500)
    ]


def to_csv_bytes(rows: list[tuple], line_terminator: str = "\n") -> bytes:
    quoted_rows = (
        ["" if value is None else '"' + value.replace('"', '""') + '"' for value in row]
        for row in rows
    )
    return "".join(",".join(row) + line_terminator for row in quoted_rows).encode()


def to_jsonl_bytes(rows: list[tuple]) -> bytes:
    return "".join(
        json.dumps(dict(zip(COLUMNS, row, strict=True)), ensure_ascii=False) + "\n"
        for row in rows
    ).encode()


def test_retention_archives_and_purges_by_age_idempotently(spark, raw, warehouse):
    for number, ingested_at in enumerate(
        [
            "2025-01-04 23:59:59",
            "2025-01-05",
            "2025-01-07 23:59:59",
            "2025-01-08",
            "2026-01-01",
        ]
    ):
        raw.deliver(ingested_at, asset(number))
    policies = {ASSETS: RetentionPolicy(archive_after_days=2, purge_after_days=5)}

    def run_sweep(source_dir: str, run_date: date) -> list[list[str]]:
        raw_retention_sweep(spark, source_dir, warehouse.root, run_date, policies)
        table_names = archive_table_name(ASSETS.bronze_name), ASSETS.bronze_name
        return [
            values(warehouse.read(table), "right(asset_id, 1)") for table in table_names
        ]

    assert (
        run_sweep(raw.path, date(2025, 1, 10))
        == run_sweep(raw.path, date(2025, 1, 10))
        == [["1", "2"], ["3", "4"]]
    )
    # A day later, row 1 is six days old and is purged from the archive.
    assert run_sweep(warehouse.root, date(2025, 1, 11)) == [["2", "3"], ["4"]]
    assert RawSource(spark, raw.path).read(ASSETS).count() == 5
