"""The star schema: six dimensions, two ownership bridges, two fact tables and the team allocation bridge.

Each dimension reference is stored as both the surrogate key and the durable enterprise key.
The extra column is cheap in Parquet and saves most queries one join per dimension.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fundmill.operators.conform import SilverTable
from fundmill.plans import silver
from fundmill.warehouse.merge import CONTENT_CHANGED

# Column holding the table version in which the row's parent last changed, or 0 if it never has.
MOVED_IN = "_moved_in_version"


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A gold table loaded from the ``source`` rows whose foreign keys all resolve in the ``parents`` dimensions.

    ``update_when`` is a SQL condition comparing the incoming row ``new`` with the stored row ``old``. None
    makes the table insert-only. ``lineage`` maps additional lineage columns to their source columns.
    """

    name: str
    source: SilverTable
    surrogate: str | None
    parents: tuple["GoldTable", ...] = ()
    update_when: str | None = CONTENT_CHANGED
    renamed: Mapping[str, str] = field(default_factory=dict)
    lineage: Mapping[str, str] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        """The business key columns."""
        return [self.renamed.get(column, column) for column in self.source.keys]

    @property
    def columns(self) -> dict[str, str]:
        """The business columns, mapped to their source column names."""
        return {
            self.renamed.get(column, column): column for column in self.source.columns
        }


@dataclass(frozen=True, eq=False)
class SummaryTable:
    """An aggregate of ``facts`` and its team allocation bridge, which are always updated together."""

    name: str
    bridge: str
    facts: GoldTable
    securities: GoldTable


TEAM = GoldTable("gold.investment_team_dimension", silver.TEAM, "investment_team_key")
FUND = GoldTable(
    "gold.portfolio_group_dimension", silver.FUND, "portfolio_group_key", (TEAM,)
)
PORTFOLIO = GoldTable(
    "gold.portfolio_dimension", silver.PORTFOLIO, "portfolio_key", (FUND,)
)
ENTITY = GoldTable("gold.entity_dimension", silver.ENTITY, "entity_key")
ASSET = GoldTable("gold.asset_dimension", silver.ASSET, "asset_key")
SECURITY = GoldTable(
    "gold.security_dimension", silver.SECURITY, "security_key", (TEAM, ENTITY, ASSET)
)

# A null end date and 9999-12-31 both mean open-ended.
_OWNERSHIP_CHANGED = """
    new.ownership_pct <> old.ownership_pct
    OR coalesce(new.end_date, DATE '9999-12-31') <> coalesce(old.end_date, DATE '9999-12-31')
"""
PORTFOLIO_OWNERSHIP = GoldTable(
    "gold.portfolio_entity_bridge",
    silver.PORTFOLIO_STAKE,
    None,
    (PORTFOLIO, ENTITY),
    _OWNERSHIP_CHANGED,
)
ASSET_OWNERSHIP = GoldTable(
    "gold.entity_asset_bridge",
    silver.ASSET_STAKE,
    None,
    (ENTITY, ASSET),
    _OWNERSHIP_CHANGED,
)

TRANSACTION = GoldTable(
    "gold.position_transactions_fact",
    silver.TRANSACTION,
    "position_transaction_fact_key",
    (PORTFOLIO, ENTITY, SECURITY),
    update_when=None,
    renamed={"stm_transaction_id": "source_system_transaction_id"},
    lineage={
        "source_system_transaction_type": "transaction_type",
        "_bronze_record_id": "_bronze_record_id",
    },
)
POSITION = SummaryTable(
    "gold.position_fact", "gold.position_team_bridge", TRANSACTION, SECURITY
)

# Listed in dependency order.
DIMENSIONS = (TEAM, FUND, PORTFOLIO, ENTITY, ASSET, SECURITY)
GOLD_TABLES = (*DIMENSIONS, PORTFOLIO_OWNERSHIP, ASSET_OWNERSHIP, TRANSACTION, POSITION)
GOLD_TABLE_NAMES = (*(table.name for table in GOLD_TABLES), POSITION.bridge)

POSITION_GRAIN = (
    silver.PORTFOLIO.key,
    silver.ENTITY.key,
    silver.SECURITY.key,
    "as_of_date",
    "transaction_type",
)

# A position is allocated 100% to its security's team, not to the team of its portfolio's fund.
WHOLE_ALLOCATION = "1.0000BD AS allocation_pct"


def summarize_positions(
    facts: DataFrame, *passthrough_columns: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate transactions into positions, adding any extra aggregates in ``also``.

    ``passthrough_columns`` must be functionally dependent on the position grain.
    """
    totals = [expr(f"sum({column}) AS {column}") for column in silver.AMOUNT_COLUMNS]
    return facts.groupBy(*POSITION_GRAIN, *passthrough_columns).agg(
        expr("'DAILY_SUMMARY' AS position_type"), *totals, *also
    )
