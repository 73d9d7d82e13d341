"""The seven daily jobs, with their target tables and SLAs."""

from dataclasses import dataclass

from fundmill.operators.conform import SilverTable
from fundmill.plans import gold, silver

Table = SilverTable | gold.GoldTable | gold.SummaryTable


@dataclass(frozen=True)
class DailyJob:
    """A scheduled job, identified in the run log by its ``code``."""

    code: str
    sla_minutes: int
    tables: tuple[Table, ...]


ENTERPRISE = DailyJob(
    "PL_ENTERPRISE_DAILY",
    45,
    (silver.TEAM, silver.FUND, silver.PORTFOLIO, gold.TEAM, gold.FUND, gold.PORTFOLIO),
)
ENTITY = DailyJob(
    "PL_ENTITY_DAILY",
    60,
    (
        silver.ENTITY,
        silver.PORTFOLIO_STAKE,
        silver.ASSET_STAKE,
        gold.ENTITY,
        gold.PORTFOLIO_OWNERSHIP,
        gold.ASSET_OWNERSHIP,
    ),
)
ASSET = DailyJob("PL_ASSET_DAILY", 45, (silver.ASSET, gold.ASSET))
MARKET = DailyJob("PL_MARKET_DAILY", 45, (silver.MARKET_SECURITY, silver.PRICE))
SECURITY = DailyJob("PL_SECURITY_DAILY", 60, (silver.SECURITY, gold.SECURITY))
TRANSACTION = DailyJob("PL_TXN_DAILY", 90, (silver.TRANSACTION, gold.TRANSACTION))
POSITION = DailyJob("PL_POSITION_SUMMARY", 30, (gold.POSITION,))

DAILY_JOBS = (ENTERPRISE, ENTITY, ASSET, MARKET, SECURITY, TRANSACTION, POSITION)

JOB_CODES = {table: job.code for job in DAILY_JOBS for table in job.tables}
