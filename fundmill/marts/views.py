"""Temporary views for querying a warehouse with Spark SQL."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.marts.hierarchy import entity_asset_hierarchy, investment_hierarchy
from fundmill.marts.positions import position_by_team, position_detail
from fundmill.monitoring.runs import recent_runs
from fundmill.quality.rejects import quarantine_summary
from fundmill.warehouse.quarantine import QUARANTINE
from fundmill.warehouse.store import MissingTableError, Warehouse

MARTS = (
    investment_hierarchy,
    entity_asset_hierarchy,
    position_detail,
    position_by_team,
    quarantine_summary,
    recent_runs,
)


def register_views(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register temporary views of the current warehouse snapshot, and return their names.

    ``gold.position_fact`` becomes ``gold_position_fact``. Each of ``MARTS`` is registered under its
    function name, or skipped if a table it depends on has not been loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    views = {
        table.replace(".", "_"): warehouse.read(table) for table in warehouse.tables()
    }
    if warehouse.has(QUARANTINE):
        for mart in MARTS:
            with suppress(MissingTableError):
                views[mart.__name__] = mart(spark, warehouse_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


@command
def warehouse_sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query on a warehouse's tables, such as gold_position_fact, and its main marts."""
    register_views(spark, warehouse_dir)
    return spark.sql(query)
