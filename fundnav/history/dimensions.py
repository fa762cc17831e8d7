"""SCD Type 2 history of funds and companies, and the effect of historic fund sizes on company NAV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import FUND_DATE_KEY, HOLDING_DATE_KEY
from fundnav.functions.dates import utc_date
from fundnav.functions.money import pro_rata
from fundnav.functions.nulls import all_not_null
from fundnav.model.company_nav import compute_commitment_terms, commitment_value
from fundnav.model.dimensions import COMPANY_ATTRIBUTES, FUND_ATTRIBUTES
from fundnav.model.snapshot import Snapshot
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.model.transactions import current_holdings
from fundnav.operators.joins import join_lookup
from fundnav.operators.scd import compute_scd2_changes, get_consistent_observations
from fundnav.operators.timeline import latest_as_of
from fundnav.plans.increments import sync_rows
from fundnav.session import materialize
from fundnav.sources.extracts import (
    count_rows_by_extract,
    list_extract_times,
    filter_extracts,
    read_extracts,
)
from fundnav.sources.ledger import RunLedger
from fundnav.sources.warehouse import Warehouse

FUND_HISTORY_TABLE = "history/funds"
COMPANY_HISTORY_TABLE = "history/companies"


def merge_extracts(
    warehouse: Warehouse, table: str, staged: DataFrame, key: str, attributes: list[str]
) -> None:
    """Idempotently merge new or partially merged extracts into an SCD Type 2 history table.

    Extracts newer than all merged ones are applied incrementally to the open rows. Otherwise the history of the
    affected entities is rebuilt, which requires ``staged`` to contain every previously merged extract.

    If an entity is missing from an extract or has conflicting values in it, that extract is ignored for the entity
    and does not close its open row.
    """

    def compute_versions(
        df: DataFrame, open_rows: DataFrame | None = None
    ) -> DataFrame:
        return compute_scd2_changes(
            get_consistent_observations(df, key, attributes, "extracted_at"),
            open_rows,
            key,
            attributes,
        )

    ledger = RunLedger(warehouse, table)
    row_counts = count_rows_by_extract(staged)
    merge_key = [key, "version"]
    merged = ledger.entries()
    pending = ledger.pending(row_counts)
    if table not in warehouse:
        warehouse.replace(table, compute_versions(staged))
    elif pending and all(extracted_at < pending[0] for extracted_at in merged):
        open_rows = warehouse.read(table).filter("is_current")
        warehouse.upsert(
            table,
            compute_versions(filter_extracts(staged, pending), open_rows),
            merge_key,
        )
    elif pending:
        if not merged.keys() <= row_counts.keys():
            raise ValueError(
                f"A late extract cannot be merged into {table} without the extracts merged before."
            )
        entities = filter_extracts(staged, pending).select(key).distinct()
        sync_rows(
            warehouse,
            table,
            compute_versions(join_lookup(staged, entities, [key], "semi")),
            merge_key,
            scope=entities,
        )
    for extracted_at in pending:
        ledger.record(extracted_at, row_counts[extracted_at])


def update_history(
    warehouse: Warehouse, table: str, staged: DataFrame, key: str, attributes: list[str]
) -> DataFrame:
    """Merge pending extracts into the history table and return it.

    If the table does not exist, it is first bootstrapped from all but the latest extract.
    """
    with warehouse.transaction():
        if table not in warehouse:
            merge_extracts(
                warehouse,
                table,
                filter_extracts(staged, list_extract_times(staged)[:-1]),
                key,
                attributes,
            )
    with warehouse.transaction():
        merge_extracts(warehouse, table, staged, key, attributes)
    return warehouse.read(table)


def build_fund_history(fund_extracts: DataFrame) -> DataFrame:
    """Build the full fund history from scratch, without writing it to the warehouse."""
    staged = stage_funds(fund_extracts, ["extracted_at"])
    observations = get_consistent_observations(
        staged, "fund_name", FUND_ATTRIBUTES, "extracted_at"
    )
    return compute_scd2_changes(observations, None, "fund_name", FUND_ATTRIBUTES)


def with_historic_size(fund_dates: DataFrame, fund_history: DataFrame) -> DataFrame:
    """Add ``historic_fund_size`` as of each ``report_date``, dropping funds that have no history.

    The first version is treated as having no start date, so it also applies to all earlier dates.
    """
    known_from = F.when(F.col("version") > 1, utc_date("valid_from")).alias(
        "report_date"
    )
    fund_sizes = fund_history.groupBy("fund_name", known_from).agg(
        F.max_by("fund_size", "version").alias("historic_fund_size"),
        F.max("version").alias("version"),
    )
    return (
        latest_as_of(fund_dates, fund_sizes, ["fund_name"], "report_date")
        .filter(all_not_null("version"))
        .drop("version")
    )


def rescale_with_historic_size(
    holdings: DataFrame,
    transactions: DataFrame,
    funds: DataFrame,
    fund_history: DataFrame,
) -> DataFrame:
    """Compute company NAV by the commitment method (method 1) with both the latest and the historic fund size.

    ``distortion`` is the NAV at the latest size minus the NAV at the historic size.
    """
    fund_sizes = with_historic_size(
        holdings.select(FUND_DATE_KEY).distinct(), fund_history
    )
    terms = compute_commitment_terms(holdings, transactions, funds).join(
        fund_sizes, FUND_DATE_KEY
    )
    historic_value = pro_rata(
        "company_valuation", "cumulative_commitment_amount", "historic_fund_size"
    )
    rescaled = join_lookup(holdings, terms, FUND_DATE_KEY).select(
        *HOLDING_DATE_KEY,
        F.col("fund_size").alias("latest_fund_size"),
        "historic_fund_size",
        commitment_value().alias("investor_company_nav"),
        historic_value.alias("historic_company_nav"),
    )
    return rescaled.withColumn(
        "distortion", F.col("investor_company_nav") - F.col("historic_company_nav")
    )


def fund_history_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each fund's size, strategy and domicile across extracts."""
    staged = stage_funds(
        read_extracts(spark, data_dir, "fund_extracts"), ["extracted_at"]
    )
    return update_history(
        Warehouse(spark, warehouse_dir),
        FUND_HISTORY_TABLE,
        staged,
        "fund_name",
        FUND_ATTRIBUTES,
    )


def company_history_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each company's name, sector and location across extracts."""
    staged = stage_companies(
        read_extracts(spark, data_dir, "company_extracts"), ["extracted_at"]
    )
    return update_history(
        Warehouse(spark, warehouse_dir),
        COMPANY_HISTORY_TABLE,
        staged,
        "company_id",
        COMPANY_ATTRIBUTES,
    )


def company_nav_historic_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the latest fund size distorts past company NAV, compared with the point-in-time size."""
    snapshot = Snapshot(spark, data_dir)
    history = materialize(
        build_fund_history(read_extracts(spark, data_dir, "fund_extracts"))
    )
    rows_with_history = join_lookup(
        snapshot.staged_companies, history.select("fund_name"), ["fund_name"], "semi"
    )
    return rescale_with_historic_size(
        current_holdings(rows_with_history),
        snapshot.transactions,
        snapshot.funds,
        history,
    )
