"""Resolve each source's foreign keys to the primary keys of the owning system using the crosswalk."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.functions.text import replace_prefix
from fundmill.operators.graph import find_shortest_paths
from fundmill.operators.joins import many_to_many_join, skew_join
from fundmill.registry.keys import (
    count_source_values,
    key_match_condition,
    keys_with_raw_columns,
    read_prefix_mappings,
)
from fundmill.registry.paths import MAX_HOPS, format_ids_expr
from fundmill.sources.raw import RawSource, read_input
from fundmill.warehouse.store import Warehouse

RESOLUTION_ROUTES = "meta.key_resolution_routes"


def _prefix_rule_edges(mappings: DataFrame) -> DataFrame:
    """Return one edge per prefix rule, plus a reverse edge with swapped prefixes for each bidirectional rule."""

    def to_edges(
        df: DataFrame,
        src_column: str,
        dst_column: str,
        old_prefix: str,
        new_prefix: str,
    ) -> DataFrame:
        return df.selectExpr(
            f"{src_column} AS src",
            f"{dst_column} AS dst",
            f"struct(crosswalk_id, {old_prefix} AS old, {new_prefix} AS new) AS label",
        )

    reverse_edges = to_edges(
        mappings.where("bidirectional"),
        "to_key_id",
        "from_key_id",
        "add_prefix",
        "strip_prefix",
    )
    return to_edges(
        mappings, "from_key_id", "to_key_id", "strip_prefix", "add_prefix"
    ).unionByName(reverse_edges)


@command
def cross_system_key_resolution(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    registry_dir: str | None = None,
    start_key: str | None = None,
    end_key: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Translate each foreign key value along the shortest path to a primary key, and check that it exists there.

    ``start_key`` and ``end_key`` restrict the search by key name or id. The paths are written to the warehouse.
    Raw values are aggregated first, so translation cost does not depend on how often a value occurs.
    """
    keys = keys_with_raw_columns(
        read_input(spark, registry_dir or raw_dir, "key_registry")
    )

    def select_endpoints(
        key_type: str, name_or_id: str | None, id_alias: str, side: str
    ) -> DataFrame:
        return keys.where(
            f"key_type = '{key_type}' AND {key_match_condition(name_or_id)}"
        ).selectExpr(
            f"key_id AS {id_alias}",
            f"concat(raw_table, '.', raw_column) AS {side}_column",
        )

    foreign_keys = select_endpoints("FOREIGN", start_key, "origin", "from")
    primary_keys = select_endpoints("PRIMARY", end_key, "reached", "to")
    shortest_paths = find_shortest_paths(
        _prefix_rule_edges(read_prefix_mappings(spark, registry_dir or raw_dir)),
        max_hops,
        foreign_keys,
    )
    paths = skew_join(
        skew_join(shortest_paths, primary_keys, "reached"), foreign_keys, "origin"
    ).selectExpr(
        "origin AS from_key_id",
        "reached AS to_key_id",
        f"{format_ids_expr('labels.crosswalk_id')} AS path_crosswalk_ids",
        "labels AS steps",
        "from_column",
        "to_column",
    )
    # Safe to collect: both sets are bounded by the number of columns in the raw tables.
    paths = materialize(
        paths, "routes", used="concat(collect_set(from_column), collect_set(to_column))"
    )
    Warehouse(spark, warehouse_dir).replace(RESOLUTION_ROUTES, paths.read())

    value_counts = count_source_values(RawSource(spark, raw_dir), paths.metrics["used"])
    value_counts = value_counts.selectExpr(
        "concat(raw_table, '.', raw_column) AS from_column", "source_value", "row_count"
    )
    value_counts = materialize(value_counts, "key-values").read()
    translation_expr = f"aggregate(steps, source_value, (value, step) -> {replace_prefix('value', 'step.old', 'step.new')})"
    translated = many_to_many_join(
        value_counts, paths.read(), ["from_column"]
    ).selectExpr("*", f"{translation_expr} AS target_value")
    existing_values = value_counts.selectExpr(
        "from_column AS to_column", "source_value AS target_value", "true AS known"
    )
    return skew_join(
        translated.drop("steps"), existing_values, ["to_column", "target_value"], "left"
    ).selectExpr(
        *(
            "from_key_id",
            "to_key_id",
            "source_value",
            "path_crosswalk_ids",
            "target_value",
        ),
        "known IS NOT NULL AS found",
        "row_count",
    )
