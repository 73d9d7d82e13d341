"""Table providers for reports, backed by either a warehouse or raw deliveries.

Reports are written once, against :class:`TableProvider`. On a loaded warehouse they scan the stored tables.
On a raw directory the conform logic becomes part of the report's query plan, so Spark reads and cleans
only the columns that the report needs, and nothing is written.
"""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundmill.files.scratch import materialize
from fundmill.functions.sql import alias_expressions, literal
from fundmill.operators.conform import (
    SilverTable,
    validate_records,
    latest_records,
    filter_valid_rows,
)
from fundmill.operators.joins import hint_shuffle_if_bulk, skew_join
from fundmill.operators.sets import union_all
from fundmill.plans import gold
from fundmill.plans.security_assembly import (
    IDENTIFIER_COLUMNS,
    MATCH_RESULT_COLUMNS,
    assemble,
    exclude_closed,
)
from fundmill.plans.silver import (
    ENTITY,
    MARKET_SECURITY,
    PORTFOLIO,
    SECURITY,
    SILVER_TABLES,
    TEAM,
    TRANSACTION,
    published_columns,
)
from fundmill.sources.raw import RawSource
from fundmill.warehouse.quarantine import ENTRY_KEY, QUARANTINE
from fundmill.warehouse.store import Warehouse


class TableProvider(ABC):
    """Read interface for the silver tables and gold facts, which join on enterprise keys.

    Facts and positions are filtered to the inclusive date range in ``period``.
    """

    period = (date.min, date.max)

    def _in_period(self, df: DataFrame) -> DataFrame:
        if self.period == TableProvider.period:
            return df
        return df.where(
            "as_of_date BETWEEN {} AND {}".format(*map(literal, self.period))
        )

    def silver(self, table: SilverTable) -> DataFrame:
        """Return the published columns of a silver table."""
        return self._conformed(table).selectExpr(*published_columns(table))

    def describe(self, df: DataFrame, table: SilverTable, *columns: str) -> DataFrame:
        """Enrich ``df`` with columns from a silver table, using a left join on the table's key."""
        return skew_join(
            df, self.silver(table).selectExpr(table.key, *columns), table.key, "left"
        )

    def matches(self) -> DataFrame:
        """Return every security with its matched market security and match result columns."""
        return self._conformed(SECURITY).selectExpr(
            SECURITY.key, MARKET_SECURITY.key, *MATCH_RESULT_COLUMNS
        )

    def gold_securities(self) -> DataFrame:
        """Return the securities eligible for the gold layer: those whose team, entity and asset exist."""
        securities_df = self._dimension(gold.SECURITY).selectExpr(*SECURITY.columns)
        for parent in gold.SECURITY.parents:
            securities_df = skew_join(
                securities_df, self._dimension(parent), parent.keys, "left_semi"
            )
        return securities_df

    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame built from these tables if needed to make repeated reads cheap."""
        return df

    def unresolved(self, table: SilverTable) -> DataFrame:
        """Return a silver table that may contain orphan rows, for callers that inner-join all its parents."""
        return self.silver(table)

    def unresolved_positions(self) -> DataFrame:
        """Return positions that may contain orphan rows, for callers that inner-join all three dimensions."""
        return self.positions()

    def members(self, dimension: gold.GoldTable, *columns: str) -> DataFrame:
        """Return a dimension's keys, foreign keys and ``columns``. May contain orphan rows, like :meth:`unresolved`."""
        parent_keys = (parent.source.key for parent in dimension.parents)
        return self._dimension(dimension).selectExpr(
            *dimension.keys, *parent_keys, *columns
        )

    def _dimension(self, dimension: gold.GoldTable) -> DataFrame:
        return self.unresolved(dimension.source)

    @abstractmethod
    def _conformed(self, table: SilverTable) -> DataFrame:
        """Return a silver table, including any lineage columns."""

    @abstractmethod
    def own_securities(self) -> DataFrame:
        """Return accepted securities with their internal identifiers, before enrichment from market data."""

    @abstractmethod
    def quarantine(self) -> DataFrame:
        """Return the key, ``resolution_status`` and ``_ingested_at`` of every quarantine entry."""

    @abstractmethod
    def facts(self, *security_columns: str) -> DataFrame:
        """Return the transaction facts, enriched with the given security columns."""

    @abstractmethod
    def positions(self, *security_columns: str) -> DataFrame:
        """Return the daily positions, enriched with the given security columns."""

    @abstractmethod
    def allocations(self) -> DataFrame:
        """Return the positions with their allocated team and its ``allocation_pct``."""


class StoredTableProvider(TableProvider):
    """Reads tables from a loaded warehouse, including archived rows. Month partitions outside the period are pruned."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def _conformed(self, table: SilverTable) -> DataFrame:
        return exclude_closed(self.warehouse.read_with_archive(table.name))

    def _dimension(self, dimension: gold.GoldTable) -> DataFrame:
        return self.warehouse.read(
            dimension.name
            if self.warehouse.has(dimension.name)
            else dimension.source.name
        )

    def own_securities(self) -> DataFrame:
        select_exprs = (
            f"own_{c} AS {c}" if c in IDENTIFIER_COLUMNS else c
            for c in SECURITY.columns
        )
        return self._conformed(SECURITY).selectExpr(*select_exprs, "_bronze_record_id")

    def quarantine(self) -> DataFrame:
        return self.warehouse.read(QUARANTINE).selectExpr(
            *ENTRY_KEY, "resolution_status", "_ingested_at"
        )

    def facts(self, *security_columns: str) -> DataFrame:
        return self._described(gold.TRANSACTION.name, security_columns)

    def positions(self, *security_columns: str) -> DataFrame:
        return self._described(gold.POSITION.name, security_columns)

    def allocations(self) -> DataFrame:
        bridge_df = self._dated(gold.POSITION.bridge).drop("as_of_date", "security_key")
        months = self.warehouse.months(gold.POSITION.bridge, *self.period)
        folders = self.warehouse.contents_with_archive(gold.POSITION.bridge).values()
        row_count = sum(folder.rows for folder in folders if folder.part in months)
        return self.positions().join(
            hint_shuffle_if_bulk(bridge_df, row_count), "position_fact_key"
        )

    def _dated(self, table_name: str) -> DataFrame:
        return self._in_period(
            self.warehouse.read_with_archive(
                table_name, self.warehouse.months(table_name, *self.period)
            )
        )

    def _described(
        self, table_name: str, security_columns: tuple[str, ...]
    ) -> DataFrame:
        df = self._dated(table_name)
        if not security_columns:
            return df
        securities_df = self.warehouse.read(gold.SECURITY.name).selectExpr(
            "security_key", *security_columns
        )
        return skew_join(df, securities_df, "security_key")


class DerivedTableProvider(TableProvider):
    """Lazily derives from raw data the tables that an initial load would store."""

    def __init__(self, raw_source: RawSource):
        self.raw = raw_source
        self._accepted: dict[SilverTable, DataFrame] = {}

    def accepted(self, table: SilverTable) -> DataFrame:
        """Return the valid rows of a table. Securities are not yet matched to market data."""
        if table not in self._accepted:
            self._accepted[table] = self._latest_valid(table, *table.parents)
        return self._accepted[table]

    def examined(self, table: SilverTable) -> DataFrame:
        """Return both the valid and the rejected rows of a table, with each row's failed rules."""
        return validate_records(
            table,
            latest_records(table, self.raw.read(table.source)),
            self._parents(*table.parents),
        )

    @cached_property
    def resolved_securities(self) -> DataFrame:
        """The securities eligible for the gold layer: those whose team, entity and asset exist."""
        securities_df = self.own_securities()
        for parent in (dimension.source for dimension in gold.SECURITY.parents):
            securities_df = skew_join(
                securities_df, self.accepted(parent), parent.key, "left_semi"
            )
        return securities_df

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return materialize(df, "derived").read()

    def unresolved(self, table: SilverTable) -> DataFrame:
        return self._latest_valid(table) if table.parents else self.silver(table)

    def unresolved_positions(self) -> DataFrame:
        return gold.summarize_positions(self._in_period(self.unresolved(TRANSACTION)))

    def _latest_valid(self, table: SilverTable, *parents: SilverTable) -> DataFrame:
        return filter_valid_rows(
            table,
            self.raw.read(table.source),
            self._parents(*parents),
            latest_only=True,
        )

    def _parents(self, *parents: SilverTable) -> dict[SilverTable, DataFrame]:
        return {parent: self.accepted(parent) for parent in parents}

    def _conformed(self, table: SilverTable) -> DataFrame:
        accepted_df = self.accepted(table)
        return (
            assemble(accepted_df, self.accepted(MARKET_SECURITY))
            if table is SECURITY
            else accepted_df
        )

    def own_securities(self) -> DataFrame:
        return self.accepted(SECURITY).drop("_ingested_at")

    def quarantine(self) -> DataFrame:
        return union_all(
            self.examined(table)
            .where("_failed_rules <> ''")
            .selectExpr(
                f"{literal(table.name)} AS source_table",
                "_bronze_record_id",
                "explode(split(_failed_rules, ',')) AS failed_rule",
                "'PENDING' AS resolution_status",
                "_ingested_at",
            )
            for table in SILVER_TABLES
        )

    def facts(self, *security_columns: str) -> DataFrame:
        # A single join to securities replaces three: the foreign key check, gold resolution and enrichment.
        transactions_df = self._in_period(
            self._latest_valid(TRANSACTION, PORTFOLIO, ENTITY)
        )
        securities_df = self.resolved_securities.selectExpr(
            SECURITY.key, *security_columns
        )
        return skew_join(
            transactions_df.selectExpr(*alias_expressions(gold.TRANSACTION.columns)),
            securities_df,
            SECURITY.key,
        )

    def positions(self, *security_columns: str) -> DataFrame:
        return gold.summarize_positions(
            self.facts(*security_columns), *security_columns
        )

    def allocations(self) -> DataFrame:
        return self.positions(TEAM.key).selectExpr("*", gold.WHOLE_ALLOCATION)


def open_tables(
    spark: SparkSession,
    path: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> TableProvider:
    """Return a provider of stored tables if ``path`` is a loaded warehouse, otherwise one derived from its raw data."""
    warehouse = Warehouse(spark, path)
    provider = (
        StoredTableProvider(warehouse)
        if warehouse.has(QUARANTINE)
        else DerivedTableProvider(RawSource(spark, path))
    )
    provider.period = (start_date, end_date)
    return provider
