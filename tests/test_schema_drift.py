"""Tests for schema drift in JSON deliveries. All records are synthetic, and some are intentionally invalid."""

import json
from datetime import date

import pytest

from fundmill.plans.conform_jobs import conform_asset
from fundmill.plans.load import Load
from fundmill.plans.silver import ASSET
from fundmill.sources.drift import (
    build_drift_report,
    land_checked_json,
    ingest_with_contract,
)
from fundmill.sources.raw import read_input
from fundmill.sources.renames import field_rename_suggestions
from fundmill.sources.schemas import ASSETS
from tests.comparing import values
from tests.deliveries import utc_timestamp


def register_schema_contract(raw, *columns, policy="BLOCK"):
    terms = {
        "schema_definition": json.dumps({"columns": columns}),
        "volume_expectation": "{}",
    }
    validity = {"effective_date": date(2020, 1, 1), "expiration_date": date(2999, 1, 1)}
    metadata = {
        "contract_id": 7,
        "contract_version": 1,
        "contract_status": "ACTIVE",
        "raw_table": ASSETS.name,
    }
    raw.register(
        "data_contracts",
        {**metadata, **terms, **validity, "breaking_change_policy": policy},
    )


def line(number, batch_id, **fields):
    defaults = {
        "_record_id": f"r{number}",
        "_batch_id": batch_id,
        "asset_id": f"SAM-A-{number}",
        "asset_name": "Site",
    }
    return json.dumps(defaults | fields)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def land(spark, raw, warehouse, inbox):
    def ingest_file(file_name, *lines):
        (inbox / file_name).write_text("\n".join(lines))
        report_df = land_checked_json(
            spark, str(inbox), warehouse.root, ASSETS.name, raw.path
        )
        return {batch_id: tuple(rest) for _, batch_id, _, *rest in values(report_df)}

    return ingest_file


def test_batch_is_validated_across_all_files_received(raw, land):
    register_schema_contract(raw, "asset_type")
    assert land("1.json", line(1, "split"), line(2, "bad"))["split"] == (
        "asset_type",
        "",
        "BLOCK",
        0,
        1,
        0,
        0,
    )
    assert land("2.json", line(3, "split", asset_type="LAND"), line(4, "bad")) == {
        "split": ("", "", "OK", 2, 0, 0, 0),
        "bad": ("asset_type", "", "BLOCK", 0, 2, 0, 0),
    }


def test_rows_are_ingested_under_warn_policy_or_without_contract(
    spark, raw, warehouse, inbox, frame
):
    register_schema_contract(raw, "asset_type", policy="WARN")
    contracts_df = read_input(spark, raw.path, "data_contracts")
    batch_times = [("old", utc_timestamp("2019-12-31 23:59:59"))]
    ingest_with_contract(warehouse, ASSETS, str(inbox), contracts_df)
    assert values(build_drift_report(warehouse, ASSETS)) == []
    (inbox / "both.json").write_text(f"{line(1, 'old')}\n{line(2, 'new')}")
    ingest_with_contract(
        warehouse,
        ASSETS,
        str(inbox),
        contracts_df,
        frame("_batch_id STRING, sent_at TIMESTAMP", batch_times),
    )
    assert values(
        build_drift_report(warehouse, ASSETS),
        "contract_id",
        "missing_fields",
        "verdict",
        "rows_landed",
    ) == [
        (None, "", "NO_CONTRACT", 1),
        (7, "asset_type", "WARN", 1),
    ]


def test_renames_are_inferred_from_value_and_shape_overlap_when_names_are_unrelated(
    spark, raw, warehouse, land
):
    register_schema_contract(raw, "asset_id")
    baseline = [
        ("LAND", "US", "2020-01-01"),
        ("LAND", "DE", "2021-02-03"),
        ("PIER", "US", "junk"),
        ("MINE", "US", None),
    ]
    renamed = [("LAND", "US", "2024-05-06"), ("PIER", "FR", "2021-02-03")]
    land(
        "both.json",
        *(
            line(n, "old", asset_type=a, location_country=b, acquisition_date=c)
            for n, (a, b, c) in enumerate(baseline)
        ),
        *(
            line(n, "new", f1=a, f2=b, f3=c, audit={"rev": 2})
            for n, (a, b, c) in enumerate(renamed, start=4)
        ),
    )
    suggestions_df = field_rename_suggestions(spark, warehouse.root, ASSETS.name).where(
        "is_suggested"
    )
    assert values(
        suggestions_df,
        "field_name",
        "column_name",
        "batches",
        "value_overlap",
        "shape_overlap",
    ) == [
        ("f1", "asset_type", 1, 0.75, 1),
        ("f2", "location_country", 1, 0.5, 1),
    ]
