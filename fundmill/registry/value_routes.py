"""Resolve keys that no prefix rule can translate, using multi-hop lookups derived from the data.

Each row of ``value_mappings`` is either a lookup (the ``from_column`` and ``to_column`` pairs in its
``lookup_table``) or a ``rule_expression`` over the string column ``value``. Each row of ``value_routes`` applies
a JSON list of mappings to a column's values and declares the expected cardinality: 1:1, N:1, 1:N or N:M.

Tables are referenced as ``bronze.<table>``, ``silver.<table>``, ``gold.security_dimension``, or
``match.best_candidates``, which pairs each security with all market securities at its first matching level.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.files.segment import read_parquet_paths
from fundmill.functions.parsing import parse_json_strings
from fundmill.functions.sql import literal, quote_identifier
from fundmill.operators.joins import many_to_many_join, skew_join
from fundmill.operators.matching import best_candidates
from fundmill.operators.sets import union_all
from fundmill.plans import gold
from fundmill.plans.security_assembly import MATCH_LEVELS
from fundmill.plans.silver import MARKET_SECURITY, SECURITY, SILVER_TABLES
from fundmill.plans.tables import TableProvider, open_tables
from fundmill.session import run_in_parallel
from fundmill.sources.raw import RawSource, read_input
from fundmill.sources.schemas import RAW_TABLES, string_columns
from fundmill.warehouse.store import Warehouse

LOOKUP_PAIRS = "meta.value_lookup_pairs"
ROUTE_VIOLATIONS = "meta.value_route_breaches"

CARDINALITY_TYPES = ("1:1", "N:1", "1:N", "N:M")

_PAIR_COLUMNS = string_columns("mapping_code", "value", "next_value")
_RESULT_COLUMNS = {
    **string_columns("route", "source_value", "target_values"),
    **{
        "target_count": "bigint",
        "status": "string",
        "declared_type": "string",
        "is_breach": "boolean",
    },
}

Catalog = Mapping[str, Callable[[], DataFrame]]


def build_catalog(raw: RawSource, tables: TableProvider) -> Catalog:
    """Return a loader for each table that mappings and routes can reference, keyed by table name."""

    def load_best_candidates() -> DataFrame:
        internal_df, market_df = map(
            tables.for_reuse, (tables.own_securities(), tables.silver(MARKET_SECURITY))
        )
        return best_candidates(
            internal_df, SECURITY.key, market_df, [MARKET_SECURITY.key], MATCH_LEVELS
        )

    return {
        **{table.bronze_name: partial(raw.read, table) for table in RAW_TABLES},
        **{table.name: partial(tables.silver, table) for table in SILVER_TABLES},
        gold.SECURITY.name: tables.gold_securities,
        "match.best_candidates": load_best_candidates,
    }


def _distinct_string_rows(df: DataFrame, **columns: str) -> DataFrame:
    """Select ``columns`` (alias=source) as strings, drop rows containing a null, and deduplicate."""
    return (
        df.selectExpr(
            *(
                f"string({quote_identifier(source)}) AS {alias}"
                for alias, source in columns.items()
            )
        )
        .dropna()
        .distinct()
    )


def _validate_routes(
    mappings: Mapping[str, Row], routes: Sequence[Row], catalog: Catalog
) -> None:
    for route in routes:
        if route.declared_type not in CARDINALITY_TYPES:
            raise ValueError(
                f"the route {route.route_code} must be declared as one of {', '.join(CARDINALITY_TYPES)}"
            )
        if unknown := [code for code in route.steps or ["any"] if code not in mappings]:
            raise ValueError(
                f"the route {route.route_code} lacks active mappings: {', '.join(unknown)}"
            )
        referenced_tables = {
            route.start_table,
            *(mappings[code].lookup_table for code in route.steps),
        }
        if unknown := sorted(referenced_tables - {None, *catalog}):
            raise ValueError(
                f"the route {route.route_code} reads unknown tables: {', '.join(unknown)}"
            )


def evaluate_route(
    route: Row, sources_df: DataFrame, mapped_df: DataFrame
) -> DataFrame:
    """Return each source value with its targets, its status, and whether it violates the declared cardinality."""
    expects_one_source, expects_one_target = (
        side == "1" for side in route.declared_type.split(":")
    )
    if expects_one_source:
        mapped_df = skew_join(
            mapped_df,
            mapped_df.groupBy("value").agg(expr("count(1) > 1 AS is_shared")),
            "value",
        )
    targets_df = mapped_df.groupBy("source_value").agg(
        expr("array_join(sort_array(collect_list(value)), ',') AS target_values"),
        expr("count(1) AS target_count"),
        expr(f"bool_or({'is_shared' if expects_one_source else 'false'}) AS is_shared"),
    )
    return sources_df.join(targets_df, "source_value", "left").selectExpr(
        f"{literal(route.route_code)} AS route",
        "source_value",
        "coalesce(target_values, '') AS target_values",
        "coalesce(target_count, 0) AS target_count",
        """CASE WHEN target_count IS NULL THEN 'UNRESOLVED' WHEN target_count > 1 THEN 'SEVERAL_TARGETS'
            WHEN is_shared THEN 'SHARED_TARGET' ELSE 'RESOLVED' END AS status""",
        f"{literal(route.declared_type)} AS declared_type",
        f"({expects_one_target} AND target_count > 1 OR is_shared) IS TRUE AS is_breach",
    )


def resolve_routes(
    warehouse: Warehouse, catalog: Catalog, mappings_df: DataFrame, routes_df: DataFrame
) -> DataFrame:
    """Resolve the distinct source values of each active route, and publish the lookups and cardinality violations.

    Both registries are maintained by hand and are read on the driver to build the query plans. Each lookup is
    built once and shared across routes. Values are deduplicated at every hop, so repeated values add no cost.
    """
    spark = warehouse.spark
    mappings_by_code = {
        row.mapping_code: row
        for row in mappings_df.where("is_active").toLocalIterator()
    }
    steps_expr = f"{parse_json_strings('mapping_codes', distinct=False)} AS steps"
    active_routes = list(
        routes_df.where("is_active").selectExpr("*", steps_expr).toLocalIterator()
    )
    _validate_routes(mappings_by_code, active_routes, catalog)

    with warehouse.change() as change:
        change.replace(LOOKUP_PAIRS, read_parquet_paths(spark, _PAIR_COLUMNS, []))

        def build_lookup(code: str) -> DataFrame:
            mapping = mappings_by_code[code]
            pairs_df = _distinct_string_rows(
                catalog[mapping.lookup_table](),
                value=mapping.from_column,
                next_value=mapping.to_column,
            )
            segment = change.append(
                LOOKUP_PAIRS,
                pairs_df.selectExpr(f"{literal(code)} AS mapping_code", "*"),
            )
            return segment.only(pairs_df.columns).read()

        def resolve_route(route: Row) -> DataFrame:
            sources_df = materialize(
                _distinct_string_rows(
                    catalog[route.start_table](), source_value=route.start_column
                ),
                "values",
            ).read()
            mapped_df = sources_df.selectExpr("source_value", "source_value AS value")
            for code in route.steps:
                if code in lookups:
                    mapped_df = many_to_many_join(mapped_df, lookups[code], ["value"])
                else:
                    mapped_df = mapped_df.withColumn(
                        "next_value", expr(mappings_by_code[code].rule_expression)
                    )
                mapped_df = materialize(
                    _distinct_string_rows(
                        mapped_df, source_value="source_value", value="next_value"
                    ),
                    "hop",
                ).read()
            return materialize(
                evaluate_route(route, sources_df, mapped_df), "resolved"
            ).read()

        lookup_codes = sorted(
            {
                code
                for route in active_routes
                for code in route.steps
                if mappings_by_code[code].lookup_table
            }
        )
        lookups = dict(
            zip(
                lookup_codes,
                run_in_parallel(spark, build_lookup, lookup_codes),
                strict=True,
            )
        )
        resolved_df = union_all(
            [
                read_parquet_paths(spark, _RESULT_COLUMNS, []),
                *run_in_parallel(spark, resolve_route, active_routes),
            ]
        )
        change.replace(
            ROUTE_VIOLATIONS, resolved_df.where("is_breach").drop("is_breach")
        )
    return resolved_df.drop("declared_type", "is_breach")


@command
def resolve_value_routes(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Map values through the registered routes of lookups and rules, and report cardinality violations.

    ``raw_dir`` may be a warehouse with landed and loaded tables.
    """
    mappings_df, routes_df = (
        read_input(spark, registry_dir or raw_dir, name)
        for name in ("value_mappings", "value_routes")
    )
    catalog = build_catalog(RawSource(spark, raw_dir), open_tables(spark, raw_dir))
    return resolve_routes(
        Warehouse(spark, warehouse_dir), catalog, mappings_df, routes_df
    )
