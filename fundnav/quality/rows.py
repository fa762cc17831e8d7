"""Row-level validation rules. None of them requires a shuffle."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import (
    CALL,
    COMMITMENT,
    COMPANY_TRANSACTION_TYPES,
    DISTRIBUTION,
    EARLIEST_DATE,
    FUND_GRAIN,
    FUND_TRANSACTION_TYPES,
)
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import is_type
from fundnav.sources.tables import union_tables

# transaction_date is also required, but it is validated by a separate rule.
REQUIRED_FUND_COLUMNS = [
    "fund_name",
    "fund_size",
    "transaction_type",
    "transaction_index",
    "transaction_amount",
]
REQUIRED_COMPANY_COLUMNS = ["fund_name", "company_id"]


def has_valid_date(run_date: Column | date | None = None) -> Column:
    """Check that the transaction date is between 1990 and the day after ``run_date`` (default: today).

    The result is never null. The extra day allows for sources in time zones that are ahead.
    """
    reference_date = F.current_date() if run_date is None else F.lit(run_date)
    transaction_date = F.col("transaction_date")
    return transaction_date.isNotNull() & transaction_date.between(
        F.lit(EARLIEST_DATE), F.date_add(reference_date, 1)
    )


def has_wrong_sign() -> Column:
    """Flag sign violations: distributions must be negative, calls and commitments positive. Zero is invalid for all three."""
    amount = F.col("transaction_amount")
    return (is_type(DISTRIBUTION) & (amount >= 0)) | (
        is_type(CALL, COMMITMENT) & (amount <= 0)
    )


def find_invalid_dates(
    fund_df: DataFrame, company_df: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return rows from either table whose date is null, too far in the past or in the future."""
    combined_df = union_tables({"fund_data": fund_df, "company_data": company_df})
    return combined_df.filter(~has_valid_date(run_date)).select(
        "source_table", "fund_name", "transaction_date"
    )


def find_wrong_signs(staged_funds: DataFrame) -> DataFrame:
    """Return fund rows, including superseded versions, whose amount has the wrong sign for the transaction type."""
    expected_sign = F.when(is_type(DISTRIBUTION), "negative").otherwise("positive")
    return staged_funds.filter(has_wrong_sign()).select(
        *FUND_GRAIN, "transaction_amount", expected_sign.alias("expected_sign")
    )


def row_rules(source_table: str, run_date: date | None = None) -> dict[str, Column]:
    """Map each quarantine reason for ``fund_data`` or ``company_data`` to a violation predicate that is never null."""
    required_columns, valid_types = {
        "fund_data": (REQUIRED_FUND_COLUMNS, FUND_TRANSACTION_TYPES),
        "company_data": (REQUIRED_COMPANY_COLUMNS, COMPANY_TRANSACTION_TYPES),
    }[source_table]
    return {
        **{f"missing_{column}": F.isnull(column) for column in required_columns},
        "invalid_date": ~has_valid_date(run_date),
        "unknown_type": F.isnotnull("transaction_type") & ~is_type(*valid_types),
    }


def split_by_rules(
    df: DataFrame, rules: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Invalid rows get a sorted ``reasons`` array of every rule they violate."""
    is_invalid = reduce(operator.or_, rules.values())
    reasons = F.array_compact(
        F.array(*[F.when(rules[reason], reason) for reason in sorted(rules)])
    )
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn("reasons", reasons)


def assert_transaction_date_valid(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """List transaction dates that are null, too far in the past or over a day after ``run_date`` (default: today)."""
    snapshot = Snapshot(spark, data_dir)
    return find_invalid_dates(snapshot.fund_data, snapshot.company_data, run_date)


def sign_convention_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cashflows and commitments whose sign was flipped upstream."""
    return find_wrong_signs(Snapshot(spark, data_dir).staged_funds)
