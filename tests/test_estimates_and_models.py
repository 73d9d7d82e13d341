import math
import random
from datetime import date, timedelta

import pytest

from fundmill.marts.estimates import (
    QUANTILES,
    approx_amount_quantiles,
    approx_team_breadth,
)
from fundmill.models.nested_means import HierarchicalMeansModel
from fundmill.models.position_risk import position_risk_model, risk_model_backtest
from fundmill.models.position_size import SIZE_MODEL, position_size_model
from fundmill.plain_sql import render_sql
from tests.comparing import assert_same_rows, connect, values
from tests.deliveries import (
    MASTER_RECORDS,
    market_security,
    price,
    security,
    transaction,
)


def test_approx_team_breadth_is_close_to_exact_counts(spark, odd_dir):
    exact_rows = sorted(
        connect(odd_dir).sql(render_sql("exact_team_breadth")).fetchall()
    )
    for approx_row, exact_row in zip(
        values(approx_team_breadth(spark, odd_dir)), exact_rows, strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert min(approx_row[3:]) >= 1 and approx_row[3:] == pytest.approx(
            exact_row[3:], rel=0.05, abs=3
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, odd_dir):
    sizes_by_group = {
        row[:2]: row[2]
        for row in connect(odd_dir)
        .sql(render_sql("sorted_transaction_sizes"))
        .fetchall()
    }
    estimates = approx_amount_quantiles(spark, odd_dir).collect()
    assert len(estimates) == len(sizes_by_group)
    for row in estimates:
        sizes = sizes_by_group[row.security_type, row.transaction_type]
        assert (row.transaction_count, row.max_usd) == (len(sizes), sizes[-1])
        for column, quantile in QUANTILES.items():
            ranks = [
                rank for rank, size in enumerate(sizes, start=1) if size == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= 0.001 * len(sizes) + 1
            )


@pytest.mark.parametrize("tables", ["tables_dir", "odd_dir"])
def test_size_model_holdout_error_is_comparable_to_mean_baseline(
    tables, spark, request
):
    data_dir = request.getfixturevalue(tables)
    baseline = (
        connect(data_dir).sql(render_sql("position_size_baseline")).to_arrow_table()
    )
    scored = position_size_model(spark, data_dir).toArrow()
    assert_same_rows(
        scored.drop_columns(["predicted_log_size", "residual"]),
        baseline.drop_columns("baseline"),
    )
    baseline_error = math.dist(
        baseline["log_size"].to_pylist(), baseline["baseline"].to_pylist()
    )
    assert math.hypot(*scored["residual"].to_pylist()) <= 1.1 * baseline_error


def test_size_model_trains_only_on_earlier_positions_and_can_be_loaded(
    spark, raw, warehouse, frame
):
    holdout_period = {"as_of_date": "2025-07-01"}
    raw.deliver(
        "2025-08-01",
        *MASTER_RECORDS,
        transaction(2, "100000", **holdout_period),
        transaction(3, "0", transaction_type="FEE", **holdout_period),
    )
    assert values(position_size_model(spark, raw.path), "predicted_log_size") == [None]

    raw.deliver("2025-08-02", transaction(1, "-100"))
    assert values(
        position_size_model(spark, raw.path, warehouse.root), "residual"
    ) == pytest.approx([math.log(1000)])
    unseen_df = frame(
        "transaction_type STRING, security_type STRING, security_group STRING",
        [("GIFT", None, None)],
    )
    predictions_df = HierarchicalMeansModel.load(warehouse, SIZE_MODEL).predict(
        unseen_df, "size"
    )
    assert values(predictions_df, "size") == pytest.approx([math.log(100)])


def test_risk_model_recovers_volatilities_and_falls_back_to_security_type(spark, raw):
    rng, prices = random.Random(1), []
    days = [
        day
        for n in range(700)
        if (day := date(2023, 7, 1) + timedelta(n)).weekday() < 5
    ]
    for security_number, volatility in {1: 0.01, 2: 0.03}.items():
        close = 100.0
        for day in days:
            close *= math.exp(rng.gauss(0, volatility))
            outlier_factor = 1000 if day == days[100] else 1
            prices.append(
                price(security_number, day.isoformat(), f"{close * outlier_factor:.6f}")
            )
    raw.deliver(
        "2025-08-01",
        *MASTER_RECORDS,
        *prices,
        *(
            make_record(n, isin=f"I{n}")
            for n in (1, 2)
            for make_record in (security, market_security)
        ),
        security(3),
        *(
            transaction(
                n, "-1000", of_security=n, as_of_date="2025-07-02", quantity="4"
            )
            for n in (1, 2, 3)
        ),
    )
    low_vol, high_vol, unlisted = (
        position_risk_model(spark, raw.path)
        .orderBy("security_enterprise_key")
        .collect()
    )
    assert [low_vol.daily_volatility, high_vol.daily_volatility] == pytest.approx(
        [0.01, 0.03], rel=0.15
    )
    assert (unlisted.estimated_by, high_vol.estimated_by) == (
        "security_type",
        "wso_security_id",
    )
    assert (
        low_vol.daily_volatility < unlisted.daily_volatility < high_vol.daily_volatility
    )
    assert high_vol.value_at_risk_usd == pytest.approx(
        2.326 * 1000 * high_vol.daily_volatility, rel=0.001
    )
    assert high_vol.expected_shortfall_usd == pytest.approx(
        2.665 * 1000 * high_vol.daily_volatility, rel=0.001
    )


def test_risk_model_scales_weekly_returns_counts_crash_as_breach_and_excludes_fees(
    spark, raw
):
    weekly_prices = [
        price(
            1, (date(2025, 6, 2) + timedelta(7 * n)).isoformat(), ("100", "110")[n % 2]
        )
        for n in range(5)
    ]
    raw.deliver(
        "2025-08-01",
        *MASTER_RECORDS,
        security(1, isin="I"),
        market_security(1, isin="I", security_type="WARRANT"),
        *weekly_prices,
        price(1, "2025-07-01", "40"),
        transaction(1, "900", quantity="10"),
        transaction(
            2, "-400", transaction_type="SELL", quantity="4", as_of_date="2025-07-02"
        ),
        transaction(3, "-77", transaction_type="FEE", as_of_date="2025-07-03"),
    )
    (holding,) = position_risk_model(spark, raw.path).collect()
    assert (holding.held_quantity, holding.exposure_usd, holding.estimated_by) == (
        6,
        600,
        "wso_security_id",
    )
    assert holding.daily_volatility == pytest.approx(math.log(1.1) / math.sqrt(5))
    assert values(
        risk_model_backtest(spark, raw.path), "return_count", "breach_count"
    ) == [(1, 1)]


def test_backtest_breach_rate_matches_confidence_level(spark, tables_dir):
    backtest = risk_model_backtest(spark, tables_dir, confidence=0.95)
    ((return_count, breach_rate),) = values(
        backtest, "sum(return_count)", "sum(breach_count) / sum(return_count)"
    )
    assert return_count > 200 and breach_rate == pytest.approx(
        0.05, abs=3 * math.sqrt(0.05 * 0.95 / return_count)
    )
