"""Generate fuzzed copies of the input tables, with many values replaced by edge cases.

All values here are synthetic, and most are deliberately malformed.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundmill.quality.profiles import DATE_COLUMNS, DECIMAL_COLUMNS
from fundmill.sources.schemas import RAW_TABLES, RawTable

OTHER_TABLES = (
    "etl_run_log",
    "key_registry",
    "key_crosswalk",
    "quality_rules",
    "data_contracts",
    "extraction_filters",
    "retention_policies",
)

TEXTS = [
    "",
    "  ",
    " padded ",
    "\ttab",
    "a|b",
    'say "hi", \\n',
    "line\r\nbreak\n",
    "\u00a0",
    "日本語🙂",
    "null",
    '""',
]
DATES = [
    "0001-01-01",
    "9999-12-31",
    "15821010",
    " 20240229 ",
    "2023-02-29",
    "0000-01-01",
    "2025",
    "2025-1-2",
    "2025-07-01\n",
]
DECIMALS = [
    "0",
    "-0.00005",
    "+1",
    ".5",
    "1.",
    "1e3",
    "1,5",
    "60%",
    "99999999999999.9999",
    "99999999999999.99995",
    "-",
    "٣",
]
TIMESTAMPS = [
    "2025-01-02T03:04:05",
    "20250102",
    "2025-01-02 24:00:00",
    "2025-01-02 03:04",
    "0001-01-01 00:00:00",
]
INTEGERS = ["+7", "007", "2147483648", "9223372036854775808", "1.0", " 12 "]
INSTANTS = [
    datetime(2025, 6, 30, 23, 59, 59, 999_999, UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 7, 4, tzinfo=UTC),
    datetime(2025, 10, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2025, 12, 31, 5, 59, 59, 900_000, UTC),
    datetime(2025, 12, 31, 6, tzinfo=UTC),
    datetime(2026, 3, 1, 0, 0, 30, tzinfo=UTC),
]
ALIASES = [
    None,
    "",
    "{}",
    '"one"',
    '["a", null, "a", "A", " a"]',
    '{"a": ["b"]}',
    "[",
    "null",
    '[""]',
]

_NON_NULL_COLUMNS = {
    "src_asset_mgmt_raw": "asset_id",
    "src_security_mgmt_raw": "security_id",
    "src_txn_mgmt_raw": "transaction_id",
}


def _edge_case_values(table: RawTable, column: str) -> list[str | None]:
    values = TEXTS
    if column in DATE_COLUMNS.get(table, ()):
        values = DATES
    elif column in DECIMAL_COLUMNS.get(table, ()):
        values = DECIMALS
    elif column in ("volume", "vintage_year"):
        values = INTEGERS
    elif column == "last_updated":
        values = TIMESTAMPS
    return (
        values
        if column in ("_record_type", _NON_NULL_COLUMNS.get(table.name))
        else [*values, None]
    )


def write_fuzzed_tables(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    """Copy the tables, randomly replacing values with edge cases or with values from other rows."""
    rng = random.Random(seed)

    def fuzz_table(name: str, edge_cases: dict[str, list], base_rate: float) -> None:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            # Most of the data depends on a few teams and funds, so mutate those rows less often.
            rate = (
                base_rate / 4
                if row.get("_record_type") in ("investment_team", "portfolio_group")
                else base_rate
            )
            for column, values in edge_cases.items():
                draw = rng.random()
                if draw < rate and values:
                    row[column] = rng.choice(values)
                elif draw < 3 * rate:
                    row[column] = rng.choice(rows)[column] or row[column]
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )

    for raw_table in RAW_TABLES:
        payload_edge_cases = {
            column: _edge_case_values(raw_table, column) for column in raw_table.payload
        }
        fuzz_table(
            raw_table.name,
            {
                **payload_edge_cases,
                "_ingested_at": INSTANTS,
                "_batch_id": ["", "it's ${odd}"],
            },
            0.03,
        )
    edge_cases_by_table = {
        "etl_run_log": {
            "start_time": INSTANTS,
            "end_time": [None, *INSTANTS],
            "status": ["RUNNING", "running"],
        },
        "key_registry": {
            "key_aliases": ALIASES,
            "key_name": TEXTS,
            "raw_column": ["_batch_id", "_ingested_at", "x"],
        },
        "key_crosswalk": {
            "from_key_id": [-1],
            "to_key_id": [-1],
            "strip_prefix": [None, "", "%"],
        },
        "data_contracts": {
            "schema_definition": ["{", "[]", '{"columns": 3}'],
            "volume_expectation": ["?", "{}"],
        },
        "extraction_filters": {"filter_value": [], "raw_table": [None]},
    }
    for name in OTHER_TABLES:
        fuzz_table(name, edge_cases_by_table.get(name, {}), 0.1)
    return str(target_dir)
