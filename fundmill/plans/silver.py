"""Definitions of the eleven silver tables: columns, business keys, parent tables and quarantine rules."""

from dataclasses import replace

from fundmill.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from fundmill.functions.sql import is_in
from fundmill.functions.text import (
    code,
    enterprise_key,
    is_blank,
    trimmed,
    trim_to_null,
)
from fundmill.operators.conform import RejectionRule, SilverTable, parent_exists
from fundmill.plans.security_assembly import IDENTIFIER_COLUMNS, MATCH_RESULT_COLUMNS
from fundmill.sources import schemas

# Allowed values of security_type for the firm's holdings.
SECURITY_TYPES = (
    "EQUITY",
    "SENIOR_DEBT",
    "MEZZANINE",
    "SUBORDINATED_DEBT",
    "CONVERTIBLE",
    "PREFERRED",
    "DERIVATIVE",
    "WARRANT",
    "OPTION",
)

# The transaction amount in portfolio currency, local currency and USD.
AMOUNT_COLUMNS = (
    "transaction_amount_portfolio",
    "transaction_amount_local",
    "transaction_amount_usd",
)


def _required_key_rules(
    key: str, *dependent_rules: RejectionRule
) -> tuple[RejectionRule, ...]:
    """Return a not-null rule for ``key``, followed by ``dependent_rules`` restricted to rows with a non-null key."""
    return (
        RejectionRule(
            "NOT_NULL_EK",
            f"{key} IS NULL",
            "The source key is missing or has an unknown prefix",
        ),
        *(
            replace(rule, fails_when=f"{key} IS NOT NULL AND ({rule.fails_when})")
            for rule in dependent_rules
        ),
    )


def _unknown_parent_condition(parent: SilverTable) -> str:
    return f"{parent.key} IS NOT NULL AND NOT {parent_exists(parent)}"


def _unknown_parent_message(parent: SilverTable) -> str:
    return f"{parent.key} is not in {parent.name}"


def _key_translation_rule(*parents: SilverTable) -> RejectionRule:
    any_key_is_null = " OR ".join(f"{parent.key} IS NULL" for parent in parents)
    return RejectionRule(
        "KEY_TRANSLATION",
        any_key_is_null,
        "A reference is missing or has an unknown prefix",
    )


TEAM = SilverTable(
    name="silver.investment_team",
    source=schemas.ENTERPRISE,
    record_type="investment_team",
    keys={
        "investment_team_enterprise_key": enterprise_key(
            "investment_team_id", "ENT", "IT"
        )
    },
    attributes={
        "investment_team_name": trimmed("team_name"),
        "investment_team_short_name": trim_to_null("team_short_name"),
        "start_date": parse_date("start_date"),
        "stop_date": parse_date("stop_date"),
    },
    source_ids={"src_investment_team_id": "investment_team_id"},
    rules=_required_key_rules(
        "investment_team_enterprise_key",
        RejectionRule(
            "START_DATE_VALID",
            "start_date IS NULL",
            "The start date is missing or unreadable",
        ),
        RejectionRule(
            "TEAM_NAME_NOT_EMPTY",
            is_blank("investment_team_name"),
            "The team has no name",
        ),
    ),
)

FUND = SilverTable(
    name="silver.portfolio_group",
    source=schemas.ENTERPRISE,
    record_type="portfolio_group",
    keys={
        "portfolio_group_enterprise_key": enterprise_key(
            "portfolio_group_id", "ENT", "PG"
        )
    },
    attributes={
        "portfolio_group_name": trimmed("pg_name"),
        "portfolio_group_short_name": trim_to_null("pg_short_name"),
        "portfolio_group_description": "pg_description",
        TEAM.key: enterprise_key("pg_team_ref", "ENT", "IT"),
        "vintage_year": parse_integer("vintage_year"),
        "strategy": trimmed("strategy"),
        "committed_capital": parse_decimal("committed_capital", 18, 2),
        "committed_capital_currency": code("committed_capital_ccy"),
        "fund_status": code("fund_status"),
    },
    source_ids={"src_portfolio_group_id": "portfolio_group_id"},
    parents=(TEAM,),
    rules=_required_key_rules(
        "portfolio_group_enterprise_key",
        RejectionRule(
            "PG_TEAM_EXISTS",
            f"NOT {parent_exists(TEAM)}",
            _unknown_parent_message(TEAM),
        ),
        RejectionRule(
            "PG_NAME_NOT_EMPTY",
            is_blank("portfolio_group_name"),
            "The fund has no name",
        ),
    ),
)

PORTFOLIO = SilverTable(
    name="silver.portfolio",
    source=schemas.ENTERPRISE,
    record_type="portfolio",
    keys={"portfolio_enterprise_key": enterprise_key("portfolio_id", "ENT", "P")},
    attributes={
        "portfolio_name": trimmed("port_name"),
        "portfolio_short_name": trim_to_null("port_short_name"),
        FUND.key: enterprise_key("port_pg_ref", "ENT", "PG"),
    },
    source_ids={"src_portfolio_id": "portfolio_id"},
    parents=(FUND,),
    rules=_required_key_rules(
        "portfolio_enterprise_key",
        RejectionRule(
            "PORT_PG_EXISTS",
            f"NOT {parent_exists(FUND)}",
            _unknown_parent_message(FUND),
        ),
        RejectionRule(
            "PORT_NAME_NOT_EMPTY",
            is_blank("portfolio_name"),
            "The portfolio has no name",
        ),
    ),
)

ENTITY = SilverTable(
    name="silver.entity",
    source=schemas.ENTITIES,
    record_type="entity",
    keys={"entity_enterprise_key": enterprise_key("entity_id", "SEM", "E")},
    attributes={
        "entity_name": trimmed("entity_name"),
        "entity_short_name": trim_to_null("entity_short_name"),
        "entity_legal_name": trim_to_null("entity_legal_name"),
        "entity_type": code("entity_type"),
        "entity_status": code("entity_status"),
        "incorporation_jurisdiction": trimmed("incorporation_jurisdiction"),
        "incorporation_date": parse_date("incorporation_date"),
    },
    source_ids={"src_entity_id": "entity_id"},
    rules=(
        *_required_key_rules("entity_enterprise_key"),
        RejectionRule(
            "ENTITY_NAME_NOT_EMPTY", is_blank("entity_name"), "The entity has no name"
        ),
    ),
)

ASSET = SilverTable(
    name="silver.asset",
    source=schemas.ASSETS,
    record_type=None,
    keys={"asset_enterprise_key": enterprise_key("asset_id", "SAM", "A")},
    attributes={
        "asset_name": trimmed("asset_name"),
        "asset_short_name": trim_to_null("asset_short_name"),
        "asset_legal_name": trim_to_null("asset_legal_name"),
        "asset_type": code("asset_type"),
        "asset_subtype": code("asset_subtype"),
        "asset_status": code("asset_status"),
        "location_country": trimmed("location_country"),
        "location_region": trimmed("location_region"),
        "acquisition_date": parse_date("acquisition_date"),
        "last_valuation_date": parse_date("last_valuation_date"),
        "last_valuation_amount": parse_decimal("last_valuation_amount", 18, 2),
        "last_valuation_currency": code("last_valuation_currency"),
    },
    source_ids={"src_asset_id": "asset_id"},
    rules=_required_key_rules(
        "asset_enterprise_key",
        RejectionRule(
            "ASSET_NAME_NOT_EMPTY", is_blank("asset_name"), "The asset has no name"
        ),
        RejectionRule(
            "ASSET_TYPE_NOT_EMPTY",
            f"asset_name <> '' AND {is_blank('asset_type')}",
            "The asset has no type",
        ),
    ),
)

_IDENTIFIER_EXPRS = {column: trim_to_null(column) for column in IDENTIFIER_COLUMNS}

MARKET_SECURITY = SilverTable(
    name="silver.ws_online_security",
    source=schemas.MARKET,
    record_type="security",
    keys={"wso_security_id": trimmed("wso_security_id")},
    attributes={
        "security_type": code("security_type"),
        "security_name": trimmed("security_name"),
        **_IDENTIFIER_EXPRS,
        "exchange": trimmed("exchange"),
        "currency": code("currency"),
        "status": code("wso_status"),
        "last_updated": parse_timestamp("last_updated"),
    },
    rules=_required_key_rules("wso_security_id"),
)

PRICE = SilverTable(
    name="silver.ws_online_pricing",
    source=schemas.MARKET,
    record_type="pricing",
    keys={
        MARKET_SECURITY.key: trimmed("wso_security_id"),
        "price_date": parse_date("price_date"),
    },
    attributes={
        "price_close": parse_decimal("price_close", 18, 6),
        "price_open": parse_decimal("price_open", 18, 6),
        "price_high": parse_decimal("price_high", 18, 6),
        "price_low": parse_decimal("price_low", 18, 6),
        "volume": parse_integer("volume", "BIGINT"),
        "currency": code("currency"),
    },
    parents=(MARKET_SECURITY,),
    rules=(
        RejectionRule(
            "PRICE_DATE_VALID",
            "price_date IS NULL",
            "The price date is missing or unreadable",
        ),
        RejectionRule(
            "PRICE_WSO_SEC_EXISTS",
            f"price_date IS NOT NULL AND NOT {parent_exists(MARKET_SECURITY)}",
            _unknown_parent_message(MARKET_SECURITY),
        ),
    ),
)


def _ownership_table(
    record_type: str, rule_prefix: str, owner: SilverTable, owned: SilverTable
) -> SilverTable:
    """Define an effective-dated ownership table linking ``owner`` to ``owned``."""
    foreign_key_exprs = {
        PORTFOLIO: enterprise_key("portfolio_ref", "SEM", "P"),
        ENTITY: enterprise_key("entity_ref", "SEM", "E"),
        ASSET: enterprise_key("asset_ref", "SEM", "A"),
    }

    def exists_rule_code(parent: SilverTable) -> str:
        return f"{rule_prefix}_{parent.name.removeprefix('silver.').upper()}_EXISTS"

    return SilverTable(
        name=f"silver.{record_type}",
        source=schemas.ENTITIES,
        record_type=record_type,
        keys={
            owner.key: foreign_key_exprs[owner],
            owned.key: foreign_key_exprs[owned],
            "effective_date": parse_date("effective_date"),
        },
        attributes={
            "ownership_pct": parse_decimal("ownership_pct", 5, 4),
            "end_date": parse_date("end_date"),
            "src_ownership_id": "ownership_id",
        },
        parents=(owner, owned),
        rules=(
            _key_translation_rule(owner, owned),
            RejectionRule(
                "EFFECTIVE_DATE_VALID",
                "effective_date IS NULL",
                "The start is missing or unreadable",
            ),
            RejectionRule(
                exists_rule_code(owner),
                _unknown_parent_condition(owner),
                _unknown_parent_message(owner),
            ),
            RejectionRule(
                exists_rule_code(owned),
                f"{parent_exists(owner)} AND {_unknown_parent_condition(owned)}",
                _unknown_parent_message(owned),
            ),
            RejectionRule(
                f"{rule_prefix}_PCT_RANGE",
                "(ownership_pct > 0 AND ownership_pct <= 1) IS NOT TRUE",
                "The share is not a number above 0 and at most 1",
            ),
            RejectionRule(
                f"{rule_prefix}_DATE_VALID",
                "end_date <= effective_date",
                "The end is not after the start",
            ),
        ),
    )


PORTFOLIO_STAKE = _ownership_table(
    "portfolio_entity_ownership", "PE", owner=PORTFOLIO, owned=ENTITY
)
ASSET_STAKE = _ownership_table(
    "entity_asset_ownership", "EA", owner=ENTITY, owned=ASSET
)

_IS_ALLOWED_TYPE = is_in("security_type", SECURITY_TYPES)

# A security may reference a team, entity or asset that does not exist yet; it is only excluded from the gold layer.
SECURITY = SilverTable(
    name="silver.security",
    source=schemas.SECURITIES,
    record_type=None,
    keys={"security_enterprise_key": enterprise_key("security_id", "SSM", "SEC")},
    attributes={
        "security_type": code("security_type"),
        "security_group": trimmed("security_group"),
        "security_name": trimmed("security_name"),
        "security_status": f"coalesce({code('security_status')}, 'ACTIVE')",
        TEAM.key: enterprise_key("team_ref", "SSM", "IT"),
        ENTITY.key: enterprise_key("entity_ref", "SSM", "E"),
        ASSET.key: enterprise_key("asset_ref", "SSM", "A"),
        **_IDENTIFIER_EXPRS,
    },
    source_ids={"src_security_id": "security_id"},
    rules=(
        *_required_key_rules("security_enterprise_key"),
        RejectionRule(
            "SEC_TYPE_VALID",
            f"({_IS_ALLOWED_TYPE}) IS NOT TRUE",
            "The type is missing or not allowed",
        ),
        RejectionRule(
            "SEC_HAS_TEAM",
            f"{_IS_ALLOWED_TYPE} AND {TEAM.key} IS NULL",
            "No usable team reference",
        ),
        RejectionRule(
            "SEC_HAS_ENTITY",
            f"{_IS_ALLOWED_TYPE} AND {ENTITY.key} IS NULL",
            "No usable entity reference",
        ),
        RejectionRule(
            "SEC_HAS_ASSET",
            f"{_IS_ALLOWED_TYPE} AND {ASSET.key} IS NULL",
            "No usable asset reference",
        ),
    ),
)

TRANSACTION = SilverTable(
    name="silver.position_transaction",
    source=schemas.TRANSACTIONS,
    record_type=None,
    keys={"stm_transaction_id": trimmed("transaction_id")},
    attributes={
        PORTFOLIO.key: enterprise_key("portfolio_id", "STM", "P"),
        ENTITY.key: enterprise_key("entity_id", "STM", "E"),
        SECURITY.key: enterprise_key("security_id", "STM", "SEC"),
        "as_of_date": parse_date("as_of_date"),
        "transaction_type": code("transaction_type"),
        "transaction_category": trimmed("transaction_category"),
        "transaction_status": code("transaction_status"),
        "transaction_amount_portfolio": parse_decimal("amount_portfolio", 18, 4),
        "transaction_amount_local": parse_decimal("amount_local", 18, 4),
        "transaction_amount_usd": parse_decimal("amount_usd", 18, 4),
        "base_fx_rate": parse_decimal("fx_rate", 18, 8),
        "quantity": parse_decimal("quantity", 18, 6),
        "order_id": trimmed("order_id"),
        "order_date": parse_date("order_date"),
        "order_status": code("order_status"),
    },
    source_ids={
        "src_portfolio_id": "portfolio_id",
        "src_entity_id": "entity_id",
        "src_security_id": "security_id",
    },
    parents=(PORTFOLIO, ENTITY, SECURITY),
    rules=(
        *_required_key_rules("stm_transaction_id"),
        _key_translation_rule(PORTFOLIO, ENTITY, SECURITY),
        RejectionRule(
            "TXN_PORTFOLIO_EXISTS",
            _unknown_parent_condition(PORTFOLIO),
            _unknown_parent_message(PORTFOLIO),
        ),
        RejectionRule(
            "TXN_ENTITY_EXISTS",
            _unknown_parent_condition(ENTITY),
            _unknown_parent_message(ENTITY),
        ),
        RejectionRule(
            "TXN_SECURITY_EXISTS",
            _unknown_parent_condition(SECURITY),
            _unknown_parent_message(SECURITY),
        ),
        RejectionRule(
            "TXN_AMOUNT_PRESENT",
            f"coalesce({', '.join(reversed(AMOUNT_COLUMNS))}) IS NULL",
            "No amount is readable",
        ),
        RejectionRule(
            "TXN_DATE_VALID",
            "as_of_date IS NULL",
            "The business date is missing or unreadable",
        ),
        RejectionRule(
            "TXN_TYPE_NOT_NULL",
            "transaction_type IS NULL",
            "The transaction has no type",
        ),
        RejectionRule(
            "TXN_STATUS_NOT_NULL",
            "transaction_status IS NULL",
            "The transaction has no status",
        ),
    ),
)

# Topologically sorted: each table comes after its dependencies.
SILVER_TABLES = (
    TEAM,
    FUND,
    PORTFOLIO,
    ENTITY,
    ASSET,
    MARKET_SECURITY,
    PRICE,
    PORTFOLIO_STAKE,
    ASSET_STAKE,
    SECURITY,
    TRANSACTION,
)


def published_columns(table: SilverTable) -> list[str]:
    """Return the columns exposed to consumers: the business columns and the source bronze record ID."""
    return [
        *table.columns,
        *(MATCH_RESULT_COLUMNS if table is SECURITY else ()),
        "_bronze_record_id",
    ]
