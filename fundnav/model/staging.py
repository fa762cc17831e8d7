"""Cast and standardise the raw rows. Staging keeps every row and never shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundnav.functions.dates import date_key
from fundnav.functions.money import MONEY_TYPE, VERSION_TYPE, WHOLE_NUMBER_TYPE
from fundnav.functions.text import nullify, standardise

# Country aliases in the extracts mapped to their standard names, and the placeholder strings that mean null.
COUNTRY_ALIASES = {"USA": "United States"}
NOT_APPLICABLE = "N/A"
PLACEHOLDERS = ["", NOT_APPLICABLE]


def _transaction_columns(amount_type: DecimalType) -> list[Column]:
    transaction_date = F.col("transaction_date").cast("date")
    return [
        F.col("transaction_type"),
        F.col("transaction_index").cast(VERSION_TYPE).alias("transaction_index"),
        transaction_date.alias("transaction_date"),
        date_key(transaction_date).alias("transaction_date_key"),
        F.col("transaction_amount").cast(amount_type).alias("transaction_amount"),
    ]


def stage_funds(fund_data: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Stage fund rows: cast sizes to whole units and amounts to cent precision, and standardise country names.

    A fund's ``sector`` is its strategy, not an industry, so it is renamed. The ``carry`` columns, such as
    load metadata, pass through unchanged.
    """
    return fund_data.select(
        *carry,
        "fund_name",
        F.col("fund_size").cast(WHOLE_NUMBER_TYPE).alias("fund_size"),
        *_transaction_columns(MONEY_TYPE),
        F.col("sector").alias("fund_strategy"),
        standardise(F.trim("country"), COUNTRY_ALIASES, ignore_case=True).alias(
            "country"
        ),
        F.trim("region").alias("region"),
    )


def stage_companies(
    company_data: DataFrame, carry: Sequence[str] = (), corrected: bool = False
) -> DataFrame:
    """Stage company rows: cast amounts, standardise country names and replace placeholders with nulls.

    Published figures depend on three quirks, so the default preserves them: amounts are rounded to whole units,
    only uppercase ``USA`` is standardised, and a blank sector stays blank. ``corrected`` fixes all three.
    """
    country = nullify(F.trim("country"), PLACEHOLDERS)
    company_id = F.col("company_id")
    if dict(company_data.dtypes)["company_id"] == "string":
        # Spreadsheet exports write ids such as 42.0, which only a decimal cast accepts.
        company_id = company_id.cast(DecimalType(19, 0))
    return company_data.select(
        *carry,
        "fund_name",
        company_id.cast("long").alias("company_id"),
        "company_name",
        *_transaction_columns(MONEY_TYPE if corrected else WHOLE_NUMBER_TYPE),
        nullify(
            F.trim("sector"), PLACEHOLDERS if corrected else [NOT_APPLICABLE]
        ).alias("sector"),
        standardise(country, COUNTRY_ALIASES, ignore_case=corrected).alias("country"),
        nullify(F.trim("region"), PLACEHOLDERS).alias("region"),
    )
