from datetime import date, datetime
from decimal import Decimal

import pytest

from fundmill import cli
from fundmill.commands import all_commands
from tests.comparing import values
from tests.deliveries import asset


def parse_args(*arguments: str):
    return cli.build_parser().parse_args(arguments)


def test_options_are_parsed_to_parameter_types():
    hierarchy_args = parse_args(
        "investment_hierarchy", "in", "--as-of", "2024-05-06", "--no-include-future"
    )
    assert (
        hierarchy_args.data_dir,
        hierarchy_args.as_of,
        hierarchy_args.include_future,
    ) == ("in", date(2024, 5, 6), False)
    cleanup_args = parse_args(
        "stale_run_cleanup", "in", "--now", "2024-05-06T07:08", "--minutes", "5"
    )
    assert (cleanup_args.now, cleanup_args.minutes, cleanup_args.warehouse_dir) == (
        datetime(2024, 5, 6, 7, 8),
        5,
        None,
    )
    assert parse_args(
        "transaction_fx_reconciliation", "in", "--tolerance", "0.5"
    ).tolerance == Decimal("0.5")


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        parse_args("--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_commands())


def test_command_runs_and_saves_or_prints_result(
    spark, raw, warehouse, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    raw.deliver("2025-01-01", asset(1), batch_id="first")
    raw.deliver("2025-01-02", asset(2))
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "conform_asset",
            raw.path,
            "--warehouse-dir",
            warehouse.root,
            "--batch-id",
            "first",
            "--save",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "asset_name") == ["Site 1"]

    cli.main(["warehouse_sql", warehouse.root, "SELECT asset_name FROM silver_asset"])
    assert "Site 1" in capsys.readouterr().out
