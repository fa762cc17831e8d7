"""Standard reports, built only from marts that passed the quality gate and were published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.model.recipes import build_lazy_model
from fundnav.operators.joins import union_all
from fundnav.plans.publication import ensure_gated_warehouse
from fundnav.plans.served import require_gated_marts, get_published_extract
from fundnav.reports.exposure import get_company_exposure
from fundnav.reports.marts import Marts
from fundnav.reports.methods import (
    DIFFERS,
    get_method_comparison,
    sort_exceptions_first,
)
from fundnav.reports.reconciliation import get_reconciliation
from fundnav.session import create_empty_df
from fundnav.sources.extracts import timestamp_literal
from fundnav.sources.schemas import SCHEMAS
from fundnav.sources.warehouse import Warehouse

COMPARISON_REPORT = "reports/method_comparison"
RECONCILIATION_REPORT = "reports/reconciliation"
EXPOSURE_REPORT = "reports/company_exposure"


def write_reports(warehouse: Warehouse) -> None:
    """Overwrite the three reports in one transaction, tagging each row with the published version's ``extracted_at``.

    The reports are empty if no version is published.
    """
    with warehouse.transaction():
        if (published_extract := get_published_extract(warehouse)) is None:
            marts = Marts(
                build_lazy_model(
                    {
                        name: create_empty_df(warehouse.spark, schema)
                        for name, schema in SCHEMAS.items()
                    }
                )
            )
        else:
            require_gated_marts(warehouse)
            marts = Marts.stored_in(warehouse)
        reports = {
            COMPARISON_REPORT: sort_exceptions_first(get_method_comparison(marts)),
            RECONCILIATION_REPORT: get_reconciliation(marts),
            EXPOSURE_REPORT: get_company_exposure(marts),
        }
        extracted_at = timestamp_literal(published_extract)
        warehouse.replace_all(
            {
                name: df.withColumn("extracted_at", extracted_at)
                for name, df in reports.items()
            }
        )


def summarise_reports(warehouse: Warehouse) -> DataFrame:
    """Return summary metrics for each date that appears in any of the stored reports."""
    all_reports = union_all(
        map(warehouse.read, [COMPARISON_REPORT, RECONCILIATION_REPORT, EXPOSURE_REPORT])
    )
    return all_reports.groupBy("report_date", "extracted_at").agg(
        F.count("comparison").alias("compared_holdings"),
        F.count_if(F.col("comparison") == DIFFERS).alias("differing_holdings"),
        F.count_if(F.col("status") == "agrees").alias("reconciled_funds"),
        F.count_if(F.col("status") == "differs").alias("broken_funds"),
        F.sum("residual").alias("residual_total"),
        F.count("company_id").alias("company_count"),
        F.sum("exposure").alias("exposure_total"),
    )


def published_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the comparison, reconciliation and exposure reports from the published marts, and summarise them.

    ``data_dir`` is read only to run ``gated_publication``, if it has never run for this warehouse.
    """
    warehouse = ensure_gated_warehouse(spark, data_dir, warehouse_dir)
    write_reports(warehouse)
    return summarise_reports(warehouse)
