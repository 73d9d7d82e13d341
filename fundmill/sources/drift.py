"""Ingest JSON deliveries with schema drift detection, without losing any values.

Bronze tables have a fixed schema, so a renamed field would otherwise be loaded as nulls. This module
profiles the keys of every line first, then validates each batch against its data contract:

* Records of a BLOCK batch go to ``held.bronze.<table>``, which no load reads, and the batch is listed
  in ``audit.held_batches``. They are released once later files or an amended contract unblock the batch.
* Fields outside the table schema are stored as VARIANT values in ``audit.unknown_fields``, by record id.
* ``audit.schema_drift`` stores each batch's verdict, along with its missing and unknown fields.
* Fields registered in ``meta.field_aliases`` are mapped to their columns (:mod:`fundmill.sources.renames`).
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment, write_segments_by_route, write_segment
from fundmill.functions.sql import literal, map_lookup, is_in, string_array
from fundmill.monitoring.contracts import BATCH, judge_batches
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.registry.definitions import FIELD_ALIASES
from fundmill.sources.landing import (
    LANDING_JOB,
    line_schema,
    once_each,
    set_lines_aside,
)
from fundmill.sources.raw import (
    new_landing_path,
    append_to_bronze,
    mark_backdated,
    read_input,
)
from fundmill.sources.schemas import RawTable, get_raw_table, string_columns
from fundmill.warehouse.follow import MICRO_BATCH_BYTES, run_stream
from fundmill.warehouse.id_filters import index_ids
from fundmill.warehouse.merge import find_missing_rows, overwrite_by_keys
from fundmill.warehouse.runlog import Run, RunLog
from fundmill.warehouse.store import Change, Warehouse

DELIVERY_FIELDS = "audit.delivery_fields"
UNKNOWN_FIELDS = "audit.unknown_fields"
SCHEMA_DRIFT = "audit.schema_drift"
HELD_BATCHES = "audit.held_batches"

_BATCH_COLUMNS = string_columns(*BATCH)
_VERDICT_COLUMNS = {
    **_BATCH_COLUMNS,
    "contract_id": "bigint",
    **string_columns("missing_fields", "unknown_fields", "verdict"),
}
_TABLE_SCHEMAS = {
    DELIVERY_FIELDS: _BATCH_COLUMNS
    | {
        "kind": "string",
        "fields": "array<string>",
        "size": "bigint",
        "began": "timestamp",
    },
    UNKNOWN_FIELDS: _BATCH_COLUMNS
    | {"_record_id": "string", "field_name": "string", "value": "variant"},
    SCHEMA_DRIFT: _VERDICT_COLUMNS,
    HELD_BATCHES: _VERDICT_COLUMNS,
}
_IS_BLOCKED = "verdict = 'BLOCK'"

# Maps a source field name to its target column name.
Aliases = Mapping[str, str]


def held_table_name(table: RawTable) -> str:
    """Return the name of the table that holds records blocked from a bronze table."""
    return f"held.{table.bronze_name}"


def read_active_aliases(warehouse: Warehouse, table: RawTable) -> Aliases:
    """Collect a table's active field aliases. They are maintained by hand and get inlined into query plans."""
    if not warehouse.size(FIELD_ALIASES.name):
        return {}
    condition = f"is_active AND raw_table = {literal(table.name)} AND {is_in('column_name', table.payload)}"
    return dict(
        sorted(
            warehouse.read(FIELD_ALIASES.name)
            .where(condition)
            .select("field_name", "column_name")
            .collect()
        )
    )


def unknown_fields_expr(
    fields_expr: str, table: RawTable, aliases: Iterable[str] = ()
) -> str:
    """Build a SQL expression for the names in an array that are neither table columns nor aliases."""
    return f"array_except({fields_expr}, {string_array([*table.delivered_columns, *aliases])})"


def read_unknown_field_values(warehouse: Warehouse, table: RawTable) -> DataFrame:
    """Read the non-null ``value`` of each unknown field as a string, by ``_record_id`` and ``field_name``."""
    unknown_df = warehouse.read(UNKNOWN_FIELDS, [table.name])
    return unknown_df.selectExpr(
        "_record_id", "field_name", "string(value) AS value"
    ).dropna()


def restore_aliased_values(
    warehouse: Warehouse, table: RawTable, records: DataFrame, aliases: Aliases
) -> DataFrame:
    """Fill null columns of stored records with the values saved under their aliases."""
    if not aliases:
        return records
    alias_values = read_unknown_field_values(warehouse, table).where(
        is_in("field_name", aliases)
    )
    entries = (
        f"{name}, max(if(field_name = {name}, value, NULL))"
        for name in map(literal, aliases)
    )
    by_record = alias_values.groupBy("_record_id").agg(
        expr(f"map({', '.join(entries)}) AS unknown")
    )
    return _with_aliased_values(
        records.join(by_record, "_record_id", "left"), aliases
    ).select(records.columns)


def _with_aliased_values(records: DataFrame, aliases: Aliases) -> DataFrame:
    for alias, column in aliases.items():
        records = records.withColumn(
            column, expr(f"coalesce({column}, string(unknown[{literal(alias)}]))")
        )
    return records


def ingest_with_contract(
    warehouse: Warehouse,
    table: RawTable,
    inbox: str,
    contracts: DataFrame,
    delivery_notes: DataFrame | None = None,
    micro_batch_bytes: int = MICRO_BATCH_BYTES,
) -> None:
    """Ingest or hold new JSON Lines files from ``inbox``, deduplicating records and saving malformed lines.

    A batch is validated against the contract in effect on its ingestion date, or on its ``sent_at`` date if
    it appears in ``delivery_notes`` (one row per ``_batch_id``). A batch that spans several micro-batches is
    validated on all lines received so far; records ingested before a BLOCK verdict are not rolled back.
    """
    _create_tables(warehouse, table)

    def process_micro_batch(lines: DataFrame) -> None:
        with RunLog(warehouse).change(LANDING_JOB, table.bronze_name, "APPEND") as (
            change,
            run,
        ):
            folder = warehouse.new_folder(table.bronze_name)
            records, malformed = write_segments_by_route(
                _parse_json_lines(lines, table, run), folder, ["record", "malformed"]
            ).values()
            if malformed.row_count:
                rejected_df = malformed.read().selectExpr(
                    "_source_file", "'MALFORMED_LINE' AS reason", "line"
                )
                set_lines_aside(change, run, table, rejected_df)
            run.rows_read = records.row_count
            new_df = _filter_new_records(change, table, records).read()
            tagged_df = new_df.selectExpr(f"{literal(table.name)} AS raw_table", "*")
            unknown_df = tagged_df.selectExpr(
                *BATCH, "_record_id", "explode(unknown) AS (field_name, value)"
            )
            change.append(UNKNOWN_FIELDS, unknown_df)
            profile = change.append(
                DELIVERY_FIELDS, _profile_batches(tagged_df, delivery_notes)
            ).read()
            aliases = read_active_aliases(warehouse, table)
            blocked_batches = _validate_batches(
                change, table, contracts, aliases, profile, profile
            )
            _ingest_or_hold(
                change,
                run,
                table,
                _with_aliased_values(new_df, aliases).select(*table.columns),
                blocked_batches,
            )
            _release_held_records(change, run, table, aliases, blocked_batches)
        index_ids(warehouse, table.bronze_name)

    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": micro_batch_bytes,
        "maxFileAge": "36500d",
    }
    lines = warehouse.spark.readStream.options(**options).text(inbox)
    lines = lines.selectExpr(
        "value AS line", "_metadata.file_path AS _source_file"
    ).where(r"line RLIKE r'\S'")
    run_stream(
        lines, warehouse, f"{table.bronze_name}.contracted-json", process_micro_batch
    )


def revalidate_batches(
    warehouse: Warehouse,
    table: RawTable,
    contracts: DataFrame,
    batches: DataFrame | None = None,
) -> None:
    """Revalidate held batches and any given ``batches`` with current contracts and aliases, and release those that pass."""
    _create_tables(warehouse, table)
    aliases = read_active_aliases(warehouse, table)
    empty_profile = warehouse.read(DELIVERY_FIELDS, ())
    with RunLog(warehouse).change(LANDING_JOB, table.bronze_name, "RELEASE") as (
        change,
        run,
    ):
        blocked_batches = _validate_batches(
            change,
            table,
            contracts,
            aliases,
            empty_profile if batches is None else batches,
            empty_profile,
        )
        _release_held_records(change, run, table, aliases, blocked_batches)
    index_ids(warehouse, table.bronze_name)


def build_drift_report(warehouse: Warehouse, table: RawTable) -> DataFrame:
    """Return each batch's verdict with counts of its ingested rows, held rows and saved unknown field values."""
    unknown_df = warehouse.read(UNKNOWN_FIELDS, [table.name]).where(
        "value IS NOT NULL AND NOT is_variant_null(value)"
    )
    length_expr = "if(schema_of_variant(value) = 'STRING', length(string(value)), 0)"
    metric_names = ("rows_landed", "rows_held", "kept_values", "kept_chars")
    metric_exprs = {
        warehouse.read_with_archive(table.bronze_name): ("1", "0", "0", "0"),
        warehouse.read(held_table_name(table)): ("0", "1", "0", "0"),
        unknown_df: ("0", "0", "1", length_expr),
    }
    row_metrics = union_all(
        df.selectExpr("_batch_id", *exprs).toDF("_batch_id", *metric_names)
        for df, exprs in metric_exprs.items()
    )
    totals = row_metrics.groupBy("_batch_id").agg(
        *(F.sum(name).alias(name) for name in metric_names)
    )
    report = warehouse.read(SCHEMA_DRIFT, [table.name]).join(
        totals, "_batch_id", "left"
    )
    return report.selectExpr(
        *_VERDICT_COLUMNS, *(f"coalesce({name}, 0) AS {name}" for name in metric_names)
    )


@command
def land_checked_json(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    raw_table: str,
    contracts_dir: str | None = None,
) -> DataFrame:
    """Ingest JSON Lines files from an inbox, hold batches that violate their contract, and report schema drift per batch."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = get_raw_table(raw_table)
    ingest_with_contract(
        warehouse,
        table,
        inbox,
        read_input(spark, contracts_dir or warehouse_dir, "data_contracts"),
    )
    return build_drift_report(warehouse, table)


@command
def release_held_batches(
    spark: SparkSession,
    warehouse_dir: str,
    raw_table: str,
    contracts_dir: str | None = None,
) -> DataFrame:
    """Revalidate held batches against current contracts, ingest those that pass, and report schema drift per batch."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = get_raw_table(raw_table)
    revalidate_batches(
        warehouse,
        table,
        read_input(spark, contracts_dir or warehouse_dir, "data_contracts"),
    )
    return build_drift_report(warehouse, table)


def _create_tables(warehouse: Warehouse, table: RawTable) -> None:
    for name, columns in {
        **_TABLE_SCHEMAS,
        table.bronze_name: table.columns,
        held_table_name(table): table.columns,
    }.items():
        warehouse.create_if_missing(name, columns)


def _parse_json_lines(lines: DataFrame, table: RawTable, run: Run) -> DataFrame:
    """Parse lines into records with their key names (``fields``) and ``unknown`` values, flagging malformed lines."""
    record_expr = f"from_json(line, {literal(line_schema(table))}, map('columnNameOfCorruptRecord', '_corrupt_record'))"
    values_expr = "try_variant_get(try_parse_json(line), '$', 'map<string, variant>')"
    unknown_expr = f"CASE WHEN size(strangers) > 0 THEN map_filter({values_expr}, (k, _) -> array_contains(strangers, k)) END"
    is_unparsable = "fields IS NULL OR size(strangers) > 0 AND unknown IS NULL OR record._corrupt_record IS NOT NULL"
    is_malformed = (
        f"{is_unparsable} OR record._record_id IS NULL OR record._batch_id IS NULL"
    )
    return (
        lines.selectExpr(
            "*",
            f"{record_expr} AS record",
            "sort_array(json_object_keys(line)) AS fields",
        )
        .selectExpr("*", f"{unknown_fields_expr('fields', table)} AS strangers")
        .selectExpr("*", f"{unknown_expr} AS unknown")
        .selectExpr(
            *(f"record.{column}" for column in table.delivered_columns),
            *(
                f"{literal(run.start_time)} AS _ingested_at",
                "_source_file",
                "fields",
                "unknown",
            ),
            *(
                f"if({is_malformed}, line, NULL) AS line",
                f"if({is_malformed}, 'malformed', 'record') AS _route",
            ),
        )
    )


def _filter_new_records(change: Change, table: RawTable, records: Segment) -> Segment:
    new_records = once_each(change, table, records)
    for table_name in (table.bronze_name, held_table_name(table)):
        missing = find_missing_rows(
            change.warehouse, table_name, new_records, ["_record_id"]
        )
        new_records = (
            missing
            if isinstance(missing, Segment)
            else materialize(missing, "new-records")
        )
    return new_records


def _profile_batches(records: DataFrame, delivery_notes: DataFrame | None) -> DataFrame:
    """Count lines per batch, record type and set of fields."""
    record_type = expr(
        f"{'_record_type' if '_record_type' in records.columns else 'string(NULL)'} AS kind"
    )
    aggregates = expr("count(1) AS size"), expr("min(_ingested_at) AS began")
    profile = records.groupBy(*BATCH, record_type, "fields").agg(*aggregates)
    if delivery_notes is None:
        return profile
    with_sent_at = profile.join(
        delivery_notes.select("_batch_id", "sent_at"), "_batch_id", "left"
    )
    return with_sent_at.withColumn("began", coalesce("sent_at", "began")).drop(
        "sent_at"
    )


def _validate_batches(
    change: Change,
    table: RawTable,
    contracts: DataFrame,
    aliases: Aliases,
    batches: DataFrame,
    new_profile: DataFrame,
) -> DataFrame:
    """Validate the given and held batches on all lines so far, store the verdicts, and return the blocked batches."""
    warehouse = change.warehouse
    partitions = [table.name]
    batch_ids = batches.select("_batch_id").union(
        warehouse.read(HELD_BATCHES, partitions).select("_batch_id")
    )
    full_profile = (
        warehouse.read(DELIVERY_FIELDS, partitions)
        .join(batch_ids, "_batch_id", "left_semi")
        .unionByName(new_profile)
    )
    resolved_fields = f"concat(fields, array_compact(transform(fields, name -> string({map_lookup('name', aliases)}))))"
    verdicts = judge_batches(
        full_profile.withColumn("fields", expr(resolved_fields)), contracts
    ).selectExpr(
        *(*BATCH, "contract_id"),
        "array_join(sort_array(coalesce(missing, array())), ',') AS missing_fields",
        f"array_join(sort_array({unknown_fields_expr('fields', table, aliases)}), ',') AS unknown_fields",
        "verdict",
    )
    verdicts = overwrite_by_keys(change, SCHEMA_DRIFT, verdicts, BATCH)
    overwrite_by_keys(change, HELD_BATCHES, verdicts, BATCH, keep_when=_IS_BLOCKED)
    return verdicts.read().where(_IS_BLOCKED)


def _ingest_or_hold(
    change: Change,
    run: Run,
    table: RawTable,
    records: DataFrame,
    blocked_batches: DataFrame,
) -> None:
    run.rows_inserted = append_to_bronze(
        change, table, skew_join(records, blocked_batches, "_batch_id", "left_anti")
    )
    held = change.append(
        held_table_name(table),
        skew_join(records, blocked_batches, "_batch_id", "left_semi"),
    )
    run.note = f"{held.row_count} rows held"


def _release_held_records(
    change: Change,
    run: Run,
    table: RawTable,
    aliases: Aliases,
    blocked_batches: DataFrame,
) -> None:
    """Move unblocked records to bronze. They keep their ingestion time, so they never overwrite a later delivery."""
    warehouse = change.warehouse
    held_table = held_table_name(table)
    if not warehouse.size(held_table):
        return
    unblocked_df = restore_aliased_values(
        warehouse,
        table,
        skew_join(
            warehouse.read(held_table), blocked_batches, "_batch_id", "left_anti"
        ),
        aliases,
    )
    released = write_segment(
        unblocked_df,
        new_landing_path(warehouse, table),
        earliest="unix_micros(min(_ingested_at))",
    )
    if released.row_count:
        change.append(table.bronze_name, released)
        change.rewrite(
            held_table,
            [""],
            lambda df: skew_join(df, blocked_batches, "_batch_id", "left_semi"),
        )
        mark_backdated(change, table, released.metrics["earliest"])
        run.rows_inserted += released.row_count
        run.note = "; ".join(
            filter(None, [run.note, f"{released.row_count} rows released"])
        )
