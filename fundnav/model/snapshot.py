"""Access to the model's source and intermediate DataFrames for one data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundnav.model.company_nav import allocate_fund_nav, scale_by_commitments
from fundnav.model.dimensions import get_fund_variants, get_unambiguous_funds
from fundnav.model.fund_nav import roll_forward
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.model.transactions import (
    HoldingScan,
    current_holdings,
    current_transactions,
    scan_holdings,
)
from fundnav.sources.tables import read_table


class Snapshot:
    """Lazy DataFrames over ``fund_data`` and ``company_data``. A job reads only the ones it accesses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @cached_property
    def fund_data(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "fund_data")

    @cached_property
    def company_data(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "company_data")

    @cached_property
    def staged_funds(self) -> DataFrame:
        return stage_funds(self.fund_data)

    @cached_property
    def staged_companies(self) -> DataFrame:
        return stage_companies(self.company_data)

    @cached_property
    def funds(self) -> DataFrame:
        """Fund attributes at the grain of the fund dimension."""
        return get_fund_variants(self.staged_funds)

    @cached_property
    def companies(self) -> DataFrame:
        """Company attributes, not deduplicated: at least one row per company dimension row."""
        return self.staged_companies

    @cached_property
    def transactions(self) -> DataFrame:
        """The current version of each fund transaction."""
        return current_transactions(self.staged_funds)

    @cached_property
    def holdings(self) -> DataFrame:
        """The current valuation per fund, company and date."""
        return current_holdings(self.staged_companies, "company_name")

    @cached_property
    def holding_values(self) -> DataFrame:
        """``holdings`` without company names, which is cheaper to compute."""
        return current_holdings(self.staged_companies)

    @cached_property
    def holding_scan(self) -> HoldingScan:
        """``holdings`` before deduplication, for the two NAV methods, which deduplicate in their own shuffle."""
        return scan_holdings(self.staged_companies, "company_name")

    @cached_property
    def fund_nav(self) -> DataFrame:
        return roll_forward(self.transactions)

    @cached_property
    def unambiguous_company_nav(self) -> DataFrame:
        """Commitment-based company NAV (method 1), excluding funds whose conflicting attributes would duplicate rows."""
        return scale_by_commitments(
            self.holding_scan, self.transactions, get_unambiguous_funds(self.funds)
        )

    @cached_property
    def company_nav_values(self) -> DataFrame:
        """Commitment-based company NAV (method 1), without company names."""
        return scale_by_commitments(
            scan_holdings(self.staged_companies), self.transactions, self.funds
        )

    @cached_property
    def implied_nav_values(self) -> DataFrame:
        """Implied company NAV (method 2), without company names."""
        return allocate_fund_nav(scan_holdings(self.staged_companies), self.fund_nav)
