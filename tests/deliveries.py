"""Builders for small raw test batches. All names, identifiers and amounts are synthetic."""

from collections import defaultdict
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundmill.sources import schemas
from fundmill.sources.schemas import RawTable

Record = tuple[RawTable, dict]


def team(number, **payload) -> Record:
    base = {
        "investment_team_id": f"ENT-IT-{number}",
        "team_name": f"Team {number}",
        "start_date": "2020-01-01",
    }
    return schemas.ENTERPRISE, {"_record_type": "investment_team", **base, **payload}


def fund(number, of_team, **payload) -> Record:
    base = {
        "portfolio_group_id": f"ENT-PG-{number}",
        "pg_name": f"Fund {number}",
        "pg_team_ref": f"ENT-IT-{of_team}",
    }
    return schemas.ENTERPRISE, {"_record_type": "portfolio_group", **base, **payload}


def portfolio(number, of_fund, **payload) -> Record:
    base = {
        "portfolio_id": f"ENT-P-{number}",
        "port_name": f"Book {number}",
        "port_pg_ref": f"ENT-PG-{of_fund}",
    }
    return schemas.ENTERPRISE, {"_record_type": "portfolio", **base, **payload}


def entity(number, **payload) -> Record:
    base = {"entity_id": f"SEM-E-{number}", "entity_name": f"Company {number}"}
    return schemas.ENTITIES, {"_record_type": "entity", **base, **payload}


def portfolio_ownership(owner, owned, share, **payload) -> Record:
    base = {
        "portfolio_ref": f"SEM-P-{owner}",
        "entity_ref": f"SEM-E-{owned}",
        "effective_date": "2021-01-01",
    }
    return schemas.ENTITIES, {
        "_record_type": "portfolio_entity_ownership",
        "ownership_pct": share,
        **base,
        **payload,
    }


def asset_ownership(owner, owned, share, **payload) -> Record:
    base = {
        "entity_ref": f"SEM-E-{owner}",
        "asset_ref": f"SEM-A-{owned}",
        "effective_date": "2021-01-01",
    }
    return schemas.ENTITIES, {
        "_record_type": "entity_asset_ownership",
        "ownership_pct": share,
        **base,
        **payload,
    }


def asset(number, **payload) -> Record:
    return schemas.ASSETS, {
        "asset_id": f"SAM-A-{number}",
        "asset_name": f"Site {number}",
        "asset_type": "LAND",
        **payload,
    }


def security(number, of_team=1, of_entity=1, of_asset=1, **payload) -> Record:
    refs = {
        "team_ref": f"SSM-IT-{of_team}",
        "entity_ref": f"SSM-E-{of_entity}",
        "asset_ref": f"SSM-A-{of_asset}",
    }
    return schemas.SECURITIES, {
        "security_id": f"SSM-SEC-{number}",
        "security_type": "EQUITY",
        **refs,
        **payload,
    }


def market_security(number, **payload) -> Record:
    base = {"wso_security_id": f"M{number}", "security_type": "EQUITY"}
    return schemas.MARKET, {"_record_type": "security", **base, **payload}


def price(number, day, close="10", **payload) -> Record:
    base = {"wso_security_id": f"M{number}", "price_date": day, "price_close": close}
    return schemas.MARKET, {"_record_type": "pricing", **base, **payload}


def transaction(
    number, usd="100", of_portfolio=1, of_entity=1, of_security=1, **payload
) -> Record:
    base = {
        "transaction_id": f"T{number}",
        "portfolio_id": f"STM-P-{of_portfolio}",
        "entity_id": f"STM-E-{of_entity}",
        "security_id": f"STM-SEC-{of_security}",
        "as_of_date": "2025-03-03",
        "transaction_type": "BUY",
        "transaction_status": "SETTLED",
        "amount_usd": usd,
    }
    return schemas.TRANSACTIONS, {**base, **payload}


# One record per dimension, each numbered 1.
MASTER_RECORDS = (
    team(1),
    fund(1, 1),
    portfolio(1, 1),
    entity(1),
    asset(1),
    security(1),
)


class RawFolder:
    """A landing folder of raw tables. Each batch appends one Parquet file per affected table."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._numbers = count(1)
        for table in schemas.RAW_TABLES:
            (folder / f"{table.name}.parquet").mkdir(parents=True)
            self._write(table, [])

    def deliver(
        self, ingested_at: str, *records: Record, batch_id: str | None = None
    ) -> None:
        """Write one batch with increasing record IDs. ``batch_id`` defaults to ``ingested_at``."""
        metadata = {
            "_batch_id": batch_id or ingested_at,
            "_ingested_at": utc_timestamp(ingested_at),
        }
        rows_by_table = defaultdict(list)
        for table, payload in records:
            rows_by_table[table].append(
                {"_record_id": f"r{next(self._numbers):04}", **metadata, **payload}
            )
        for table, rows in rows_by_table.items():
            self._write(table, rows)

    def register(self, name: str, *rows: dict) -> None:
        """Create or overwrite a registry or policy table."""
        pq.write_table(
            pa.Table.from_struct_array(pa.array(rows)),
            Path(self.path, f"{name}.parquet"),
        )

    def _write(self, table: RawTable, rows: list[dict]) -> None:
        column_types = {name: pa.string() for name in table.columns} | {
            "_ingested_at": pa.timestamp("us", "UTC")
        }
        # Write to a hidden file and rename it, so a streaming reader never sees a partial file.
        temp_path = Path(self.path, f"{table.name}.parquet", ".draft")
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(column_types)), temp_path)
        temp_path.rename(temp_path.with_name(f"{next(self._numbers):04}.parquet"))


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)
