"""The 93 data quality checks that the dimensional model must pass before publishing, plus advisory checks."""

from datetime import date

from pyspark.sql import functions as F

from fundnav.domain import (
    COMPANY_GRAIN,
    COMPANY_TRANSACTION_TYPES,
    FUND_GRAIN,
    FUND_STRATEGIES,
    FUND_TRANSACTION_TYPES,
    HOLDING_DATE_KEY,
)
from fundnav.quality.checks import (
    Check,
    QueryCheck,
    RowCheck,
    accepted_values,
    equal_row_count,
    not_null,
    relationships,
    unique,
    unique_combination,
)
from fundnav.quality.entities import count_conflicting_ids, count_conflicting_names
from fundnav.quality.rows import (
    REQUIRED_COMPANY_COLUMNS,
    REQUIRED_FUND_COLUMNS,
    find_invalid_dates,
    has_wrong_sign,
)

# Maps each fact table foreign key to the dimension table and column it references.
_FOREIGN_KEY_TARGETS = {
    "fund_key": ("dim_fund", "fund_key"),
    "company_key": ("dim_company", "company_key"),
    "transaction_date_key": ("dim_date", "date_key"),
    "report_date_key": ("dim_date", "date_key"),
}


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [not_null(table, column) for column in columns]


def _primary_key_checks(table: str, *columns: str) -> list[Check]:
    return [unique(table, column) for column in columns] + _not_null_checks(
        table, *columns
    )


def _foreign_key_checks(table: str, *columns: str) -> list[Check]:
    return [
        relationships(table, column, *_FOREIGN_KEY_TARGETS[column])
        for column in columns
    ] + _not_null_checks(table, *columns)


def staging_checks(run_date: date | None = None) -> list[Check]:
    fund_table = "stg_fund_data"
    company_table = "stg_company_data"
    return [
        *_not_null_checks(fund_table, *REQUIRED_FUND_COLUMNS, "transaction_date"),
        *_not_null_checks(company_table, *REQUIRED_COMPANY_COLUMNS),
        QueryCheck(
            company_table,
            "duplicate_companies",
            "company_id",
            lambda tables: count_conflicting_names(tables[company_table]),
        ),
        QueryCheck(
            fund_table,
            "transaction_date_valid",
            "transaction_date",
            lambda tables: find_invalid_dates(
                tables[fund_table], tables[company_table], run_date
            ),
        ),
    ]


def dimension_checks() -> list[Check]:
    return [
        *_primary_key_checks("dim_date", "date_key", "calendar_date"),
        *_not_null_checks(
            "dim_date",
            "calendar_quarter_label",
            "is_month_end",
            "is_quarter_end",
            "is_year_end",
        ),
        *_primary_key_checks("dim_fund", "fund_key", "fund_name"),
        *_not_null_checks("dim_fund", "ownership_pct"),
        accepted_values("dim_fund", "fund_strategy", FUND_STRATEGIES),
        *_primary_key_checks("dim_company", "company_key", "company_id"),
        *_not_null_checks("dim_company", "company_name", "is_other_assets"),
    ]


def transaction_fact_checks() -> list[Check]:
    fund_table = "fct_fund_transaction"
    company_table = "fct_company_valuations"
    return [
        *_primary_key_checks(fund_table, "fund_transaction_key"),
        unique_combination(fund_table, FUND_GRAIN),
        *_foreign_key_checks(fund_table, "fund_key", "transaction_date_key"),
        *_not_null_checks(
            fund_table,
            "transaction_type",
            "transaction_index",
            "transaction_date",
            "is_latest_restatement",
        ),
        accepted_values(fund_table, "transaction_type", FUND_TRANSACTION_TYPES),
        *_primary_key_checks(company_table, "company_transaction_key"),
        unique_combination(company_table, COMPANY_GRAIN),
        *_foreign_key_checks(
            company_table, "fund_key", "company_key", "transaction_date_key"
        ),
        *_not_null_checks(company_table, "is_latest_restatement"),
        accepted_values(company_table, "transaction_type", COMPANY_TRANSACTION_TYPES),
    ]


def nav_fact_checks() -> list[Check]:
    fund_nav_table = "fct_fund_nav"
    company_nav_table = "fct_company_nav"
    implied_nav_table = "fct_company_nav_implied"
    checks = [
        *_primary_key_checks(fund_nav_table, "fund_nav_key"),
        *_foreign_key_checks(fund_nav_table, "fund_key", "report_date_key"),
        *_not_null_checks(
            fund_nav_table,
            "report_date",
            "valuation_date",
            "valuation_amount",
            "cashflows_since_valuation",
            "nav",
        ),
        *_not_null_checks(
            company_nav_table,
            "report_date",
            "fund_size",
            "cumulative_commitment_amount",
        ),
        *_not_null_checks(
            company_nav_table, "company_valuation", "is_pre_commitment_valuation"
        ),
        *_not_null_checks(implied_nav_table, "fund_nav", "total_company_valuation"),
    ]
    for table in (company_nav_table, implied_nav_table):
        checks += [
            *_primary_key_checks(table, "company_nav_key"),
            unique_combination(table, HOLDING_DATE_KEY),
            *_foreign_key_checks(table, "fund_key", "company_key", "report_date_key"),
            *_not_null_checks(table, "ownership_pct", "investor_company_nav"),
        ]
    return checks


def all_checks(run_date: date | None = None) -> list[Check]:
    """Return all blocking checks. Dates are validated as of ``run_date`` (default: today)."""
    return (
        staging_checks(run_date)
        + dimension_checks()
        + transaction_fact_checks()
        + nav_fact_checks()
    )


def advisory_checks() -> list[Check]:
    """Return the non-blocking checks. They require the model, both raw tables and the ``reconciliation`` table."""
    fund_table = "stg_fund_data"
    company_table = "stg_company_data"
    return [
        equal_row_count(fund_table, "fund_data"),
        equal_row_count(company_table, "company_data"),
        accepted_values(fund_table, "transaction_type", FUND_TRANSACTION_TYPES),
        accepted_values(company_table, "transaction_type", COMPANY_TRANSACTION_TYPES),
        RowCheck(fund_table, "sign_convention", "transaction_amount", has_wrong_sign()),
        RowCheck(fund_table, "non_zero", "fund_size", F.col("fund_size") == 0),
        QueryCheck(
            "dim_company",
            "one_name_per_id",
            "company_id",
            lambda tables: count_conflicting_names(tables["dim_company"]),
        ),
        QueryCheck(
            "dim_company",
            "one_id_per_name",
            "company_name",
            lambda tables: count_conflicting_ids(tables["dim_company"]),
        ),
        RowCheck(
            "reconciliation", "nav_reconciles", "residual", F.col("status") == "differs"
        ),
    ]
