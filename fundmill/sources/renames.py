"""Detect fields renamed by a source and backfill their values into the original columns.

After a rename, batches are missing a column and contain an unknown field instead. Candidate pairs are
compared by name, values and value patterns. Once a data steward registers a pair in
``meta.field_aliases``, later deliveries are ingested normally, and earlier ones can be repaired
from the values saved by :mod:`fundmill.sources.drift`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.files.segment import write_segment
from fundmill.functions.sql import literal, string_array
from fundmill.monitoring.contracts import BATCH
from fundmill.operators.joins import skew_join
from fundmill.sources.drift import (
    DELIVERY_FIELDS,
    SCHEMA_DRIFT,
    Aliases,
    read_active_aliases,
    build_drift_report,
    revalidate_batches,
    read_unknown_field_values,
    restore_aliased_values,
    unknown_fields_expr,
)
from fundmill.sources.landing import LANDING_JOB
from fundmill.sources.raw import new_landing_path, mark_backdated, read_input
from fundmill.sources.schemas import RawTable, get_raw_table
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import Warehouse

MIN_SIMILARITY = 0.6

# "BL-0042" and "Loan-7" both reduce to the pattern "A-9".
_VALUE_PATTERN_EXPR = (
    r"regexp_replace(regexp_replace(value, r'\p{L}+', 'A'), '[0-9]+', '9')"
)
_FIELD_COLUMN_KEYS = ["field_name", "column_name"]


def _value_distribution(
    values: DataFrame, key_col: str, frequency_col: str
) -> DataFrame:
    """Compute the relative frequency of each hashed value and value pattern (``trait``) per ``key_col``."""
    features_expr = f"stack(2, 'value', xxhash64(value), 'shape', xxhash64({_VALUE_PATTERN_EXPR})) AS (aspect, trait)"
    counts = materialize(
        values.selectExpr(key_col, features_expr)
        .groupBy(key_col, "aspect", "trait")
        .count(),
        "traits",
    ).read()
    totals = counts.groupBy(key_col, "aspect").agg(expr("sum(count) AS total"))
    return skew_join(counts, totals, [key_col, "aspect"]).selectExpr(
        key_col, "aspect", "trait", f"count / total AS {frequency_col}"
    )


def suggest_renames(warehouse: Warehouse, table: RawTable) -> DataFrame:
    """Score the similarity of each unknown field to each column missing from one or more of the same ``batches``.

    Each overlap is the histogram intersection of the field's distribution and the bronze column's.
    A pair ``is_suggested`` if it is a mutual best match and either its name similarity or the mean of its
    two overlaps is at least ``MIN_SIMILARITY``. Fields that already have an alias are excluded.
    """
    unknown_expr = unknown_fields_expr(
        "fields", table, read_active_aliases(warehouse, table)
    )
    pairs = (
        warehouse.read(DELIVERY_FIELDS, [table.name])
        .groupBy("_batch_id")
        .agg(expr("array_distinct(flatten(collect_set(fields))) AS fields"))
        .selectExpr("fields", f"explode({unknown_expr}) AS field_name")
        .selectExpr(
            "field_name",
            f"explode(array_except({string_array(table.payload)}, fields)) AS column_name",
        )
        .groupBy(*_FIELD_COLUMN_KEYS)
        .agg(expr("count(1) AS batches"))
    )
    pairs_segment = materialize(
        pairs, "rename-candidates", columns="collect_set(column_name)"
    )
    pairs = pairs_segment.read()
    missing_columns = pairs_segment.metrics["columns"]
    bronze_df = warehouse.read(table.bronze_name, None if missing_columns else ())
    column_values = bronze_df.unpivot(
        [], missing_columns or table.payload, "column_name", "value"
    ).dropna()
    field_values = skew_join(
        read_unknown_field_values(warehouse, table), pairs, "field_name", "left_semi"
    )

    field_dist = _value_distribution(field_values, "field_name", "sent")
    column_dist = _value_distribution(column_values, "column_name", "known")
    overlap_aggs = (
        expr(f"sum(if(aspect = '{aspect}', least(sent, known), 0)) AS {aspect}_overlap")
        for aspect in ("value", "shape")
    )
    overlaps = (
        skew_join(field_dist, column_dist, ["aspect", "trait"])
        .groupBy(*_FIELD_COLUMN_KEYS)
        .agg(*overlap_aggs)
    )
    edit_distance = "levenshtein(lower(field_name), column_name) / greatest(length(field_name), length(column_name))"
    rank_order = (
        "name_likeness + value_overlap + shape_overlap DESC, field_name, column_name"
    )
    is_best_match = " AND ".join(
        f"row_number() OVER (PARTITION BY {key} ORDER BY {rank_order}) = 1"
        for key in _FIELD_COLUMN_KEYS
    )
    is_similar = f"greatest(name_likeness, (value_overlap + shape_overlap) / 2) >= {MIN_SIMILARITY}"
    return (
        pairs.join(overlaps, _FIELD_COLUMN_KEYS, "left")
        .selectExpr(
            *(
                f"{literal(table.name)} AS raw_table",
                *pairs.columns,
                f"round(1 - {edit_distance}, 4) AS name_likeness",
            ),
            *(
                f"round(coalesce({aspect}_overlap, 0), 4) AS {aspect}_overlap"
                for aspect in ("value", "shape")
            ),
        )
        .selectExpr("*", f"{is_best_match} AND {is_similar} AS is_suggested")
    )


def _backfill_aliased_columns(
    warehouse: Warehouse, table: RawTable, aliases: Aliases, batches: DataFrame
) -> None:
    """Backfill nulls in the aliased columns of the given batches, rewriting only the affected folders."""
    non_null_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in set(aliases.values())
    )
    with RunLog(warehouse).change(LANDING_JOB, table.bronze_name, "REPAIR") as (
        change,
        run,
    ):
        bronze_df = warehouse.read(table.bronze_name).selectExpr(
            "*",
            f"{non_null_count} AS were_filled",
            "regexp_extract(_metadata.file_path, '.*/', 0) AS folder",
        )
        repaired_df = restore_aliased_values(
            warehouse,
            table,
            skew_join(bronze_df, batches, "_batch_id", "left_semi"),
            aliases,
        )
        aggregates = "count(1)", "collect_set(folder)", "unix_micros(min(_ingested_at))"
        run.rows_updated, paths, earliest_micros = (
            repaired_df.where(f"{non_null_count} > were_filled")
            .selectExpr(*aggregates)
            .first()
        )
        all_folders = warehouse.folders(table.bronze_name)
        if folders := [
            folder
            for folder in all_folders
            if any(f"/{warehouse.relative(folder)}/" in path for path in paths)
        ]:
            backfilled_df = restore_aliased_values(
                warehouse,
                table,
                warehouse.read_folders(table.bronze_name, folders),
                aliases,
            )
            rewritten = write_segment(backfilled_df, new_landing_path(warehouse, table))
            run.rows_read = change.replace_folders(
                table.bronze_name, folders, rewritten
            ).row_count
            mark_backdated(change, table, earliest_micros)


def repair_deliveries(
    warehouse: Warehouse, table: RawTable, contracts: DataFrame
) -> DataFrame:
    """Apply registered aliases to previously delivered batches, and report on those batches.

    Records that a lenient contract allowed into bronze are backfilled in place, and held batches are revalidated
    and released. Record ids and ingestion times are preserved, so loading the records corrects silver and closes
    their quarantine entries without overwriting later deliveries. Archived records are not modified.
    ``restored_values`` counts a batch's non-null values in the aliased bronze columns. The repair is idempotent.
    """
    aliases = read_active_aliases(warehouse, table)
    profiles = warehouse.read(DELIVERY_FIELDS, [table.name])
    aliased_batch_ids = profiles.where(
        f"arrays_overlap(fields, {string_array(aliases)})"
    ).select("_batch_id")
    batches = warehouse.read(SCHEMA_DRIFT, [table.name]).join(
        aliased_batch_ids, "_batch_id", "left_semi"
    )
    batches = materialize(
        batches.selectExpr("_batch_id", "verdict AS former_verdict"), "renamed-batches"
    ).read()
    if aliases:
        _backfill_aliased_columns(warehouse, table, aliases, batches)
    revalidate_batches(warehouse, table, contracts, batches)

    values_expr = f"explode(array({', '.join(set(aliases.values()))})) AS value"
    bronze_df = skew_join(
        warehouse.read(table.bronze_name), batches, "_batch_id", "left_semi"
    )
    totals = (
        bronze_df.selectExpr("_batch_id", values_expr)
        .groupBy("_batch_id")
        .agg(
            expr("count(value) AS restored_values"),
            expr("sum(length(value)) AS restored_chars"),
        )
    )
    report = (
        build_drift_report(warehouse, table)
        .join(batches, "_batch_id")
        .join(totals, "_batch_id", "left")
        .fillna(0)
    )
    return report.select(
        *BATCH,
        "former_verdict",
        "verdict",
        "rows_landed",
        "rows_held",
        *totals.columns[1:],
    )


@command
def field_rename_suggestions(
    spark: SparkSession, warehouse_dir: str, raw_table: str
) -> DataFrame:
    """List unknown fields that may be renamed columns. Register confirmed renames with registry_upsert."""
    return suggest_renames(Warehouse(spark, warehouse_dir), get_raw_table(raw_table))


@command
def repair_renamed_fields(
    spark: SparkSession,
    warehouse_dir: str,
    raw_table: str,
    contracts_dir: str | None = None,
) -> DataFrame:
    """Backfill columns from their aliases in meta.field_aliases, and release batches held because of the renames."""
    contracts = read_input(spark, contracts_dir or warehouse_dir, "data_contracts")
    return repair_deliveries(
        Warehouse(spark, warehouse_dir), get_raw_table(raw_table), contracts
    )
