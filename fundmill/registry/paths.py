"""Find translation paths between keys by traversing the active crosswalk mappings.

``start_key`` and ``end_key`` accept a key name or id. If ``start_key`` is set, only paths from it are traversed.
"""

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.operators.graph import find_shortest_paths, find_paths
from fundmill.operators.joins import skew_join
from fundmill.registry.keys import key_match_condition
from fundmill.sources.raw import read_input
from fundmill.warehouse.store import Warehouse

SHORTEST_PATHS = "meta.key_shortest_paths"
MAX_HOPS = 5


def _read_active_mappings(spark: SparkSession, registry_dir: str) -> DataFrame:
    return (
        read_input(spark, registry_dir, "key_crosswalk")
        .where("is_active")
        .selectExpr(
            "from_key_id AS src",
            "to_key_id AS dst",
            "crosswalk_id AS label",
            "bidirectional",
        )
    )


def _lookup_key_ids(
    spark: SparkSession, registry_dir: str, key: str | None, alias: str
) -> DataFrame | None:
    if key is None:
        return None
    return (
        read_input(spark, registry_dir, "key_registry")
        .where(key_match_condition(key))
        .selectExpr(f"key_id AS {alias}")
    )


def _filter_by_end_key(
    paths: DataFrame, registry_dir: str, end_key: str | None
) -> DataFrame:
    end_ids = _lookup_key_ids(paths.sparkSession, registry_dir, end_key, "reached")
    return (
        paths if end_ids is None else skew_join(paths, end_ids, "reached", "left_semi")
    )


def format_ids_expr(ids: str) -> str:
    """Return a SQL expression that formats an array of ids as a string such as ``[12,7]``."""
    return f"concat('[', array_join(CAST({ids} AS ARRAY<STRING>), ','), ']')"


def _format_paths(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "origin AS from_key_id",
        "reached AS to_key_id",
        "size(labels) AS hop_count",
        f"{format_ids_expr('labels')} AS path_crosswalk_ids",
    )


@command
def key_path_walks(
    spark: SparkSession,
    registry_dir: str,
    max_hops: int = MAX_HOPS,
    start_key: str | None = None,
    end_key: str | None = None,
) -> DataFrame:
    """List every path from a registered key as a sequence of key names, including paths with cycles."""
    keys = read_input(spark, registry_dir, "key_registry")
    mappings = _read_active_mappings(spark, registry_dir).select("src", "dst")
    for endpoint in ("src", "dst"):
        mappings = skew_join(
            mappings,
            keys.selectExpr(f"key_id AS {endpoint}", f"key_name AS {endpoint}_name"),
            endpoint,
        )
    edges = mappings.selectExpr("src", "dst", "struct(src_name, dst_name) AS label")
    paths = find_paths(
        edges,
        max_hops,
        _lookup_key_ids(spark, registry_dir, start_key, "origin"),
        revisit=True,
    )
    return _filter_by_end_key(paths, registry_dir, end_key).selectExpr(
        "origin AS start_key_id",
        "reached AS end_key_id",
        "size(labels) AS hop",
        "concat_ws(' → ', labels[0].src_name, labels.dst_name) AS path",
    )


@command
def key_paths_between(
    spark: SparkSession,
    registry_dir: str,
    max_hops: int = MAX_HOPS,
    start_key: str | None = None,
    end_key: str | None = None,
) -> DataFrame:
    """List every simple path between two keys, that is, every path that visits no key twice."""
    start_ids = _lookup_key_ids(spark, registry_dir, start_key, "origin")
    paths = find_paths(
        _read_active_mappings(spark, registry_dir), max_hops, start_ids, revisit=False
    )
    return _format_paths(_filter_by_end_key(paths, registry_dir, end_key))


@command
def key_shortest_paths(
    spark: SparkSession,
    registry_dir: str,
    warehouse_dir: str | None = None,
    max_hops: int = MAX_HOPS,
    start_key: str | None = None,
    end_key: str | None = None,
) -> DataFrame:
    """Write one shortest path per connected key pair, traversing bidirectional mappings in both directions."""
    forward_edges = _read_active_mappings(spark, registry_dir)
    reverse_edges = forward_edges.where("bidirectional").selectExpr(
        "dst AS src", "src AS dst", "label", "bidirectional"
    )
    paths = find_shortest_paths(
        forward_edges.unionByName(reverse_edges),
        max_hops,
        _lookup_key_ids(spark, registry_dir, start_key, "origin"),
    )
    return Warehouse(spark, warehouse_dir).replace(
        SHORTEST_PATHS, _format_paths(_filter_by_end_key(paths, registry_dir, end_key))
    )
