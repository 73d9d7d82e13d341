"""Schemas of the six raw tables. All payload columns are strings, stored exactly as delivered."""

from dataclasses import dataclass

_INGEST_COLUMNS = {
    "_record_id": "string",
    "_batch_id": "string",
    "_ingested_at": "timestamp",
    "_source_file": "string",
}


def string_columns(*names: str) -> dict[str, str]:
    """Map each column name to the SQL type ``string``."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True)
class RawTable:
    """Definition of the raw table for one source system."""

    name: str
    source_system_id: int
    payload: tuple[str, ...]

    @property
    def bronze_name(self) -> str:
        """The table's qualified name in the bronze layer."""
        return f"bronze.{self.name}"

    @property
    def columns(self) -> dict[str, str]:
        """The declared schema: four ingestion metadata columns, followed by the payload."""
        return {**_INGEST_COLUMNS, **string_columns(*self.payload)}

    @property
    def delivered_columns(self) -> tuple[str, ...]:
        """The columns sent by the source. The file name and ingestion time are added during ingestion."""
        return ("_record_id", "_batch_id", *self.payload)


def _split_names(names: str) -> tuple[str, ...]:
    return tuple(names.split())


ENTERPRISE = RawTable(
    "src_enterprise_raw",
    source_system_id=1,
    payload=_split_names("""
        _record_type
        investment_team_id team_name team_short_name start_date stop_date
        portfolio_group_id pg_name pg_short_name pg_description pg_team_ref vintage_year strategy
        committed_capital committed_capital_ccy fund_status
        portfolio_id port_name port_short_name port_pg_ref
    """),
)
ENTITIES = RawTable(
    "src_entity_mgmt_raw",
    source_system_id=2,
    payload=_split_names("""
        _record_type
        entity_id entity_name entity_short_name entity_legal_name entity_type entity_status
        incorporation_jurisdiction incorporation_date
        ownership_id portfolio_ref entity_ref asset_ref ownership_pct effective_date end_date
    """),
)
ASSETS = RawTable(
    "src_asset_mgmt_raw",
    source_system_id=3,
    payload=_split_names("""
        asset_id asset_name asset_short_name asset_legal_name asset_type asset_subtype asset_status
        location_country location_region acquisition_date
        last_valuation_date last_valuation_amount last_valuation_currency
    """),
)
SECURITIES = RawTable(
    "src_security_mgmt_raw",
    source_system_id=4,
    payload=_split_names("""
        security_id security_type security_group security_name security_status
        team_ref entity_ref asset_ref bank_loan_id cusip isin ticker
    """),
)
TRANSACTIONS = RawTable(
    "src_txn_mgmt_raw",
    source_system_id=5,
    payload=_split_names("""
        transaction_id portfolio_id entity_id security_id as_of_date
        transaction_type transaction_category transaction_status
        amount_portfolio amount_local amount_usd fx_rate quantity order_id order_date order_status
    """),
)
MARKET = RawTable(
    "src_ws_online_raw",
    source_system_id=6,
    payload=_split_names("""
        _record_type
        wso_security_id security_type security_name bank_loan_id cusip isin ticker
        exchange currency wso_status last_updated
        price_date price_close price_open price_high price_low volume
    """),
)

RAW_TABLES = (ENTERPRISE, ENTITIES, ASSETS, SECURITIES, TRANSACTIONS, MARKET)


def get_raw_table(name: str) -> RawTable:
    """Look up a raw table by name."""
    for table in RAW_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"{name!r} is not one of the raw tables: {', '.join(t.name for t in RAW_TABLES)}"
    )
