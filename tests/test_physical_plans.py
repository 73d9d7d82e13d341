"""Tests for the physical plan properties that the jobs need to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from fundmill.marts.positions import (
    position_by_team,
    position_detail,
    position_ownership_as_of,
    top_positions_by_team,
)
from fundmill.operators.conform import latest_records
from fundmill.operators.joins import many_to_many_join, skew_join
from fundmill.operators.timelines import as_of_join
from fundmill.plans.silver import PRICE
from fundmill.quality.ownership import overowned_periods
from fundmill.registry.paths import key_path_walks
from fundmill.securities.matches import security_match_cascade
from fundmill.sources.raw import RawSource, batch_condition
from tests.comparing import values

# These settings make a few megabytes of data behave like tables that are too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame (a third of the rows share one key) with broadcast joins disabled."""
    original_settings = {name: spark.conf.get(name) for name in LARGE_TABLE_SETTINGS}
    for name, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, value)
    yield spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS k",
        "date_add(DATE '2024-01-01', int(id % 99)) AS d",
        "md5(string(id)) AS text",
    )
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, hot_rows, plan_of
):
    def is_skew_optimized(join_fn) -> bool:
        counts_df = spark.range(2000).groupBy(expr("id DIV 2 AS k")).count()
        result_df = (
            join_fn(hot_rows, counts_df).groupBy("k", "count").agg(F.max("text"))
        )
        assert len(result_df.collect()) == 1000
        return "skew=true" in plan_of(result_df)

    assert is_skew_optimized(lambda left, right: skew_join(left, right, "k"))
    assert not is_skew_optimized(lambda left, right: left.join(right, "k"))


def test_as_of_join_splits_hot_key(hot_rows, plan_of):
    timeline_df = hot_rows.selectExpr("k", "d AS day", "d AS since").distinct()
    result_df = as_of_join(hot_rows, "d", timeline_df, ["k"]).selectExpr(
        "count_if(since = d)", "max(text)"
    )
    assert result_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(result_df)


def test_many_to_many_join_spreads_high_fanout_key_across_partitions(spark):
    left_df = spark.range(0, 3000, 1, 1).selectExpr(
        "if(id < 2500, 0, id) AS k", "id AS a"
    )
    right_df = left_df.selectExpr("k", "a AS b")
    joined_df = many_to_many_join(left_df, right_df, ["k"], also="a <= b")
    partition_stats = values(
        joined_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.sum("b").alias("b")
        ),
        "n",
        "b",
    )
    assert sum(size for size, _ in partition_stats) == 2500 * 2501 // 2 + 500
    assert sum(total for _, total in partition_stats) == sum(
        b * (b + 1) for b in range(2500)
    ) + sum(range(2500, 3000))
    assert partition_stats[-1][0] < 0.3 * sum(size for size, _ in partition_stats)


def test_position_detail_shuffles_fact_sized_data_at_most_five_times(
    spark, tables_dir, hot_rows, plan_of
):
    exchanges = re.findall(
        r"\) Exchange\nInput .*", plan_of(position_detail(spark, tables_dir))
    )
    assert 0 < sum("transaction_type" in exchange for exchange in exchanges) <= 5


def test_deduplication_pushes_down_filters_and_reduces_before_single_shuffle(
    spark, tables_dir, plan_of
):
    plan = plan_of(
        latest_records(
            PRICE,
            RawSource(spark, tables_dir, batch_condition("B7")).read(PRICE.source),
        )
    )
    assert "EqualTo(_record_type,pricing)" in plan and "EqualTo(_batch_id,B7)" in plan
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning(") == 1


def test_report_on_raw_tables_scans_transactions_once_and_prunes_columns(
    spark, tables_dir, plan_of
):
    (read_schema,) = re.findall(
        r"ReadSchema: .*transaction_id.*", plan_of(position_by_team(spark, tables_dir))
    )
    assert not re.search(
        "order_id|quantity|fx_rate|_source_file|_batch_id", read_schema
    )


def test_top_positions_applies_partial_limit_before_shuffle(spark, tables_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        top_positions_by_team(spark, tables_dir)
    )


@pytest.mark.parametrize(
    "report",
    [
        position_ownership_as_of,
        overowned_periods,
        security_match_cascade,
        key_path_walks,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    report, spark, tables_dir, plan_of
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python",
        plan_of(report(spark, tables_dir)),
    )
