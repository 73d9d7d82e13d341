"""Look up registered keys by name or alias, and translate their values using the crosswalk."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.functions.parsing import parse_json_strings
from fundmill.functions.sql import literal, is_in, quote_identifier
from fundmill.functions.text import replace_prefix
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.sources import schemas
from fundmill.sources.raw import RawSource, read_input

# Internal source systems only. Market vendor ids are matched rather than translated.
TRANSLATED_TABLES = (
    schemas.ENTERPRISE,
    schemas.ENTITIES,
    schemas.ASSETS,
    schemas.SECURITIES,
    schemas.TRANSACTIONS,
)


def resolved_names(keys: DataFrame) -> DataFrame:
    """Return one active key per key name, breaking ties by lowest source system id, then lowest key id."""
    return (
        keys.where("is_active")
        .groupBy("key_name")
        .agg(
            expr("min(struct(source_system_id, key_id)) AS meant"),
            expr("count(1) AS candidate_count"),
        )
        .selectExpr(
            "key_name",
            "meant.key_id",
            "meant.source_system_id",
            "candidate_count",
            "candidate_count > 1 AS is_ambiguous",
        )
    )


@command
def resolve_key_names(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Resolve every key name to one active key, and flag names shared by multiple keys."""
    return resolved_names(read_input(spark, registry_dir, "key_registry"))


@command
def key_alias_lookup(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Build a lookup table from each alias to the active keys that list it."""
    aliases = (
        read_input(spark, registry_dir, "key_registry")
        .where("is_active")
        .selectExpr(
            f"explode({parse_json_strings('key_aliases')}) AS alias",
            "key_id",
            "key_name",
        )
    )
    return skew_join(
        aliases, aliases.groupBy("alias").agg(expr("count(1) AS keys_sharing")), "alias"
    )


def key_match_condition(name_or_id: str | int | None) -> str:
    """Return a SQL predicate that matches a registered key by name or id. None matches all keys."""
    return (
        "true"
        if name_or_id is None
        else f"{literal(str(name_or_id))} IN (key_name, string(key_id))"
    )


def _string_column_names(table: schemas.RawTable) -> list[str]:
    return [name for name, sql_type in table.columns.items() if sql_type == "string"]


def keys_with_raw_columns(keys: DataFrame) -> DataFrame:
    """Return the keys whose ``raw_table`` and ``raw_column`` refer to a string column of an internal source."""
    predicates = (
        f"raw_table = {literal(t.name)} AND {is_in('raw_column', _string_column_names(t))}"
        for t in TRANSLATED_TABLES
    )
    return keys.where(" OR ".join(predicates))


def read_prefix_mappings(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Read the active crosswalk mappings that have a prefix translation rule."""
    mappings = read_input(spark, registry_dir, "key_crosswalk")
    return mappings.where(
        "is_active AND strip_prefix IS NOT NULL AND add_prefix IS NOT NULL"
    )


def count_source_values(raw: RawSource, columns: Collection[str]) -> DataFrame:
    """Count rows per distinct non-null value in each column, given as ``table.column``. Scans each table once."""

    def unpivot_columns(table: schemas.RawTable) -> DataFrame:
        selected_columns = [
            column
            for column in _string_column_names(table)
            if f"{table.name}.{column}" in columns
        ]
        map_entries = ", ".join(
            f"{literal(column)}, {quote_identifier(column)}"
            for column in selected_columns
        )
        return raw.read(table).selectExpr(
            f"{literal(table.name)} AS raw_table",
            f"explode(CAST(map({map_entries}) AS MAP<STRING, STRING>)) AS (raw_column, source_value)",
        )

    return (
        union_all(map(unpivot_columns, TRANSLATED_TABLES))
        .where("source_value IS NOT NULL")
        .groupBy("raw_table", "raw_column", "source_value")
        .agg(expr("count(1) AS row_count"))
    )


@command
def crosswalk_translate_keys(
    spark: SparkSession, raw_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Translate each distinct source key in the raw tables using the crosswalk's prefix rules.

    The registries determine which columns to read. Each table is scanned once, for those columns only,
    and its values are aggregated before being joined to the rules.
    """
    keys = keys_with_raw_columns(
        read_input(spark, registry_dir or raw_dir, "key_registry")
    )
    key_columns = keys.selectExpr("key_id AS from_key_id", "raw_table", "raw_column")
    # Safe to collect: the set is bounded by the number of columns in the raw tables.
    rules = materialize(
        skew_join(
            read_prefix_mappings(spark, registry_dir or raw_dir),
            key_columns,
            "from_key_id",
        ),
        "prefix-rules",
        used="collect_set(concat(raw_table, '.', raw_column))",
    )
    value_counts = count_source_values(RawSource(spark, raw_dir), rules.metrics["used"])
    return skew_join(
        value_counts, rules.read(), ["raw_table", "raw_column"]
    ).selectExpr(
        "crosswalk_id",
        "source_value",
        "raw_table",
        "raw_column",
        f"{replace_prefix('source_value', 'strip_prefix', 'add_prefix')} AS enterprise_key",
        "row_count",
    )
