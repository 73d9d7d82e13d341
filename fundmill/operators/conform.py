"""Transform raw records into typed, deduplicated and validated rows, driven by a table definition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fundmill.files.scratch import materialize
from fundmill.functions.sql import alias_expressions, literal, concat_true_names
from fundmill.functions.text import struct_to_json
from fundmill.operators.dedup import first_per_key
from fundmill.operators.joins import is_bulk, skew_join
from fundmill.operators.sieves import BloomFilter, key_hash, split_by_bloom_filters
from fundmill.session import run_in_parallel
from fundmill.sources.schemas import RawTable

LATEST_FIRST = "_ingested_at DESC, _bronze_record_id DESC"


@dataclass(frozen=True)
class RejectionRule:
    """A validation rule that rejects a row when ``fails_when``, a predicate on its conformed columns, is true."""

    code: str
    fails_when: str
    detail: str


@dataclass(frozen=True, eq=False)
class SilverTable:
    """Definition of a conformed table derived from a raw table.

    ``keys`` (the business key), ``attributes`` and ``source_ids`` map column names to expressions on
    the raw row; ``source_ids`` is stored for lineage only. A row references each of its ``parents``
    through a foreign key column named after that parent's key, and the rules must reject the row
    unless :func:`parent_exists` is true for all of them.
    """

    name: str
    source: RawTable
    record_type: str | None
    keys: Mapping[str, str]
    attributes: Mapping[str, str]
    rules: tuple[RejectionRule, ...]
    parents: tuple["SilverTable", ...] = ()
    source_ids: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The key column name. Only valid for tables with a single-column key."""
        (column,) = self.keys
        return column

    @property
    def columns(self) -> dict[str, str]:
        """The key and attribute columns with their expressions."""
        return {**self.keys, **self.attributes}


ParentTables = Mapping[SilverTable, DataFrame]


def parent_exists(parent: SilverTable) -> str:
    """Return a SQL predicate for use in rules: true if the row's parent exists, and false otherwise."""
    return f"({_parent_flag_column(parent)} IS NOT NULL)"


def _parent_flag_column(parent: SilverTable) -> str:
    return f"_found_{parent.key}"


def filter_by_record_type(table: SilverTable, raw: DataFrame) -> DataFrame:
    """Filter raw rows to the table's record type, if it has one."""
    return (
        raw.where(f"_record_type = {literal(table.record_type)}")
        if table.record_type
        else raw
    )


def latest_records(table: SilverTable, raw: DataFrame, *within: str) -> DataFrame:
    """Return the latest raw row for each combination of business key and ``within`` columns.

    Keys are compared after cleaning, so formatting variants of a key count as duplicates. Rows with
    a null key column are never deduplicated, because each of them must reach the quarantine.
    """
    return first_per_key(
        filter_by_record_type(table, raw),
        _dedup_keys(table, within),
        "_ingested_at DESC, _record_id DESC",
    )


def _dedup_keys(table: SilverTable, within: Sequence[str]) -> list[str]:
    keys = list(table.keys.values())
    has_null_key = " OR ".join(f"({key}) IS NULL" for key in keys)
    return [*keys, *within, f"CASE WHEN {has_null_key} THEN _record_id END"]


def clean(table: SilverTable, records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the conformed columns, followed by ``_bronze_record_id``, ``_ingested_at`` and ``extra_exprs``."""
    return records.selectExpr(
        *alias_expressions(table.columns),
        "_record_id AS _bronze_record_id",
        "_ingested_at",
        *extra_exprs,
    )


def validate_records(
    table: SilverTable, records: DataFrame, parents: ParentTables
) -> DataFrame:
    """Clean raw rows and evaluate all rules in one pass, keeping every row.

    Besides the conformed and lineage columns, ``_failed_rules`` lists the failed rules' codes (an empty
    string for a valid row) and ``_payload`` holds a rejected row's raw payload as JSON.
    """
    for parent in table.parents:
        parent_keys_df = parents[parent].selectExpr(
            f"{parent.key} AS _parent", f"true AS {_parent_flag_column(parent)}"
        )
        child_df = records.selectExpr("*", f"{table.columns[parent.key]} AS _parent")
        records = skew_join(child_df, parent_keys_df, "_parent", "left").drop("_parent")
    return _apply_rules(table, records)


def validate_records_bulk(
    table: SilverTable, raw: DataFrame, parents: ParentTables, *within: str
) -> DataFrame:
    """Deduplicate and validate an input that is too large to shuffle in full.

    Equivalent to :func:`validate_records` on :func:`latest_records`. Key-only scans first find the duplicate
    keys and the orphan foreign keys. A row is shuffled only if it may have a duplicate key, or if it may
    have an orphan foreign key and there are too many of those to broadcast.
    """
    records = filter_by_record_type(table, raw)
    dedup_keys = _dedup_keys(table, within)

    def find_orphan_keys(parent: SilverTable) -> DataFrame:
        foreign_keys_df = (
            records.selectExpr(f"{table.columns[parent.key]} AS _parent")
            .dropna()
            .distinct()
        )
        parent_keys_df = (
            parents[parent]
            .selectExpr(f"{parent.key} AS _parent", "true AS _known")
            .hint("merge")
        )
        return (
            foreign_keys_df.join(parent_keys_df, "_parent", "left")
            .where("_known IS NULL")
            .drop("_known")
        )

    key_counts_df = (
        records.selectExpr(f"{key_hash(dedup_keys)} AS key_hash")
        .groupBy("key_hash")
        .count()
    )
    key_dfs = [
        key_counts_df.where("count > 1").drop("count"),
        *map(find_orphan_keys, table.parents),
    ]
    duplicate_keys, *orphan_segments = run_in_parallel(
        raw.sparkSession, lambda df: materialize(df, "doubtful-keys"), key_dfs
    )
    orphans_by_parent = dict(zip(table.parents, orphan_segments, strict=True))

    bulk_orphans = {
        parent: keys
        for parent, keys in orphans_by_parent.items()
        if is_bulk(keys.row_count)
    }
    orphan_filters = (
        BloomFilter([table.columns[parent.key]], keys, key_hash(["_parent"]))
        for parent, keys in bulk_orphans.items()
    )
    candidate_df, passthrough_df = split_by_bloom_filters(
        records, BloomFilter(dedup_keys, duplicate_keys), *orphan_filters
    )
    candidate_df = latest_records(table, candidate_df, *within)
    for parent, keys in orphans_by_parent.items():
        foreign_key, flag_column = table.columns[parent.key], _parent_flag_column(
            parent
        )
        if parent in bulk_orphans:
            candidate_df = _flag_existing_parent(
                candidate_df, foreign_key, keys.read().hint("merge"), flag_column
            )
            passthrough_df = passthrough_df.selectExpr(
                "*", f"if(({foreign_key}) IS NOT NULL, true, NULL) AS {flag_column}"
            )
        else:
            orphan_keys_df = keys.read().hint("broadcast")
            candidate_df, passthrough_df = (
                _flag_existing_parent(df, foreign_key, orphan_keys_df, flag_column)
                for df in (candidate_df, passthrough_df)
            )
    return _apply_rules(table, passthrough_df).unionByName(
        _apply_rules(table, candidate_df)
    )


def _flag_existing_parent(
    records: DataFrame, foreign_key: str, orphan_keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: true if ``foreign_key`` is non-null and not in ``orphan_keys_df``, otherwise null."""
    lookup_df = orphan_keys_df.selectExpr("_parent", "true AS _unknown")
    return skew_join(
        records.selectExpr("*", f"{foreign_key} AS _parent"),
        lookup_df,
        "_parent",
        "left",
    ).selectExpr(
        "* EXCEPT (_parent, _unknown)",
        f"if(_parent IS NOT NULL AND _unknown IS NULL, true, NULL) AS {flag_column}",
    )


def _apply_rules(table: SilverTable, records: DataFrame) -> DataFrame:
    flag_columns = [_parent_flag_column(parent) for parent in table.parents]
    payload_expr = f"struct({', '.join(table.source.payload)}) AS _raw"
    cleaned_df = clean(
        table,
        records,
        *alias_expressions(table.source_ids),
        "_batch_id",
        "_source_file",
        payload_expr,
        *flag_columns,
    )
    failed_rules_expr = concat_true_names(
        {rule.code: rule.fails_when for rule in table.rules}
    )
    return cleaned_df.selectExpr(
        "*", f"{failed_rules_expr} AS _failed_rules"
    ).selectExpr(
        f"* EXCEPT ({', '.join(['_raw', *flag_columns])})",
        f"CASE WHEN _failed_rules <> '' THEN {struct_to_json('_raw')} END AS _payload",
    )


def filter_valid_rows(
    table: SilverTable, raw: DataFrame, parents: ParentTables, *, latest_only: bool
) -> DataFrame:
    """Return the cleaned rows that pass :func:`validate_records`, for callers that need no rejection reasons.

    With ``latest_only``, a row must also be the latest for its key. The raw payload is not needed, so
    rows are cleaned before the shuffle, and columns used only by the rules are never shuffled. A
    parent omitted from ``parents`` is not checked, as the caller is expected to join it afterwards.
    """
    valid_condition = " AND ".join(
        f"({rule.fails_when}) IS NOT TRUE" for rule in table.rules
    )
    for parent in table.parents:
        # Only require a non-null foreign key here; the semi-joins below check that the parent exists.
        valid_condition = valid_condition.replace(
            _parent_flag_column(parent), parent.key
        )
    df = clean(table, filter_by_record_type(table, raw)).selectExpr(
        "*", f"{valid_condition} AS _passes"
    )
    if latest_only:
        df = first_per_key(df, list(table.keys), LATEST_FIRST)
    df = df.where("_passes").drop("_passes")
    for parent, parent_df in parents.items():
        df = skew_join(df, parent_df, parent.key, "left_semi")
    return df
