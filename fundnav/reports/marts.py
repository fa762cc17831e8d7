"""Report inputs loaded from prebuilt mart tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fundnav.model.dimensions import get_unambiguous_funds
from fundnav.model.recipes import get_current_holdings
from fundnav.model.snapshot import Snapshot
from fundnav.operators.joins import join_lookup
from fundnav.plans.layers import MARTS, stored_name
from fundnav.plans.lineage import require_consistent_lineage
from fundnav.plans.served import is_gated, require_gated_marts
from fundnav.sources.warehouse import Warehouse


class Marts:
    """Mart-backed alternative to ``Snapshot`` that avoids reading raw tables and resolving restatements."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.companies = tables["dim_company"]
        self.holding_values = get_current_holdings(
            tables["fct_company_valuations"]
        ).drop("company_name")
        self.fund_nav = tables["fct_fund_nav"]
        self.company_nav_values = tables["fct_company_nav"]
        self.implied_nav_values = tables["fct_company_nav_implied"]
        unambiguous_funds = get_unambiguous_funds(tables["dim_fund"])
        self.unambiguous_company_nav = join_lookup(
            self.company_nav_values, unambiguous_funds, ["fund_name"], "semi"
        )

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Marts":
        """Load all marts from one warehouse version, isolated from later commits. Raise if their lineage is inconsistent."""
        require_consistent_lineage(warehouse, MARTS)
        return cls({table: warehouse.read(stored_name(table)) for table in MARTS})


Model = Snapshot | Marts


def load_report_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Model:
    """Load the warehouse marts if they all exist, otherwise fall back to the raw snapshots.

    Raise if the warehouse has a quality gate that no extract has passed, since the fallback would bypass its checks.
    """
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
        if is_gated(warehouse):
            require_gated_marts(warehouse)
        if all(stored_name(table) in warehouse for table in MARTS):
            return Marts.stored_in(warehouse)
    return Snapshot(spark, data_dir)
