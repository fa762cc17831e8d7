"""Incrementally maintain fund NAV, company NAV and open breaks from deliveries.

A late restatement changes all later NAVs of its fund, and a new fund size changes all its company values, so
no watermark is safe. The current figures are kept in state tables instead, and each increment recomputes only the
affected funds and dates. The first call to each update function takes the snapshot rows and
performs a full load.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import (
    COMMITMENT,
    FUND_DATE_KEY,
    FUND_FIGURE_KEY,
    FUND_GRAIN,
    HOLDING_DATE_KEY,
    NAV_TYPES,
)
from fundnav.functions.nulls import all_not_null
from fundnav.model.company_nav import scale_by_commitments
from fundnav.model.fund_nav import roll_forward
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.model.transactions import get_holding_versions, is_type
from fundnav.operators.joins import union_all
from fundnav.operators.skew import route_by_skew
from fundnav.operators.versions import rank_by_highest, deduplicate_by_rank
from fundnav.plans.increments import (
    ARRIVAL_COLUMNS,
    BEFORE,
    IS_NEW,
    AffectedFunds,
    apply_increments,
    snapshot_to_delivery,
    fund_partition_options,
    resolve_upserts,
    rank_by_latest_arrival,
    sync_rows,
    store_winners,
)
from fundnav.reports.reconciliation import reconcile
from fundnav.session import (
    ZSTD_PARQUET_OPTIONS,
    map_concurrently,
    materialize,
    run_concurrently,
)
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import KeySelection, Warehouse

FUND_NAV = "live/fund_nav"
COMPANY_NAV = "live/company_nav"
OPEN_BREAKS = "live/open_breaks"


class _StateUpdate(NamedTuple):
    """Incoming rows for a state table that keeps the top-ranked row per key."""

    state: str
    rows: DataFrame
    key: list[str]
    ranking: list[Column]


def _fund_figures_update(
    fund_deliveries: DataFrame, transaction_types: list[str], with_sizes: bool
) -> _StateUpdate:
    """Build the state update for the given types. A fund's latest known size is an extra row with null type and date."""
    staged = stage_funds(fund_deliveries, ARRIVAL_COLUMNS).filter(
        all_not_null("fund_name")
    )
    figures = staged.filter(
        is_type(*transaction_types) & all_not_null(*FUND_FIGURE_KEY)
    ).select(*FUND_GRAIN, "transaction_amount", *ARRIVAL_COLUMNS)
    sizes = staged.filter(F.lit(with_sizes)).select(
        "fund_name", "fund_size", *ARRIVAL_COLUMNS
    )
    ranking = [
        *rank_by_highest("transaction_index"),
        F.isnull("fund_size"),
        *rank_by_latest_arrival(),
    ]
    ranking += rank_by_highest("transaction_amount", "fund_size")
    return _StateUpdate(
        "fund_figures", union_all([figures, sizes]), FUND_FIGURE_KEY, ranking
    )


def _valuations_update(company_deliveries: DataFrame) -> _StateUpdate:
    """Build the state update for company valuations. Rows for an unknown fund are retained until the fund arrives."""
    valuations = get_holding_versions(
        stage_companies(company_deliveries, ARRIVAL_COLUMNS),
        "transaction_index",
        *ARRIVAL_COLUMNS,
    )
    ranking = (
        rank_by_highest("transaction_index")
        + rank_by_latest_arrival()
        + rank_by_highest("company_valuation")
    )
    return _StateUpdate("company_valuations", valuations, HOLDING_DATE_KEY, ranking)


def _compute_company_nav(figures: DataFrame, valuations: DataFrame) -> DataFrame:
    return scale_by_commitments(
        valuations, figures, figures.filter(F.isnull("transaction_type"))
    )


def _initialize_live_table(
    warehouse: Warehouse,
    name: str,
    updates: list[_StateUpdate],
    compute: Callable[..., DataFrame],
) -> None:
    partition_options = fund_partition_options(*[update.rows for update in updates])

    def write_state(update: _StateUpdate) -> DataFrame:
        """Deduplicate and write the state, range-partitioned by ``part`` so that the write needs no extra shuffle."""

        def deduplicate(df: DataFrame) -> DataFrame:
            return deduplicate_by_rank(df, ["part", *update.key], update.ranking).drop(
                "part"
            )

        rows = update.rows.withColumn("part", F.expr(partition_options["split_by"]))
        state = route_by_skew(
            rows, ["part", "fund_name"], deduplicate, deduplicate, in_ranges=True
        )
        return warehouse.replace(
            update.state, state, **partition_options, shuffle=False
        )

    warehouse.replace(
        name,
        compute(*map_concurrently(warehouse.spark, write_state, updates)),
        **partition_options,
    )


def _get_delivered_dates(updates: list[_StateUpdate]) -> DataFrame:
    """Return the distinct delivered (fund, report date) pairs. Fund-level figures have a null report date."""
    undated = updates[0].rows.select(
        "fund_name", F.lit(None).cast("date").alias("report_date")
    )
    return materialize(
        union_all(
            [undated, *[update.rows.select(FUND_DATE_KEY) for update in updates[1:]]]
        ).distinct()
    )


def _filter_stale_rows(
    df: DataFrame, delivered_dates: DataFrame, changed_figures: DataFrame
) -> DataFrame:
    """Return the rows invalidated by a valuation (same date), a fund figure (its date onwards) or a fund size (all dates)."""
    valuation_dates = delivered_dates.filter(all_not_null("report_date")).select(
        *FUND_DATE_KEY, F.lit(False)
    )
    invalidations = valuation_dates.union(
        changed_figures.select("fund_name", "transaction_date", F.lit(True))
    )
    join_condition = F.expr(
        "fund_name = fund AND (day IS NULL OR report_date = day OR onwards AND report_date > day)"
    )
    return df.join(invalidations.toDF("fund", "day", "onwards"), join_condition, "semi")


def _apply_increment(
    warehouse: Warehouse,
    name: str,
    key: list[str],
    updates: list[_StateUpdate],
    compute: Callable[..., DataFrame],
) -> None:
    def resolve_state(update: _StateUpdate, selection: KeySelection) -> DataFrame:
        return resolve_upserts(
            warehouse.read_versions(update.state, selection),
            update.rows,
            update.key,
            update.ranking,
        )

    def materialize_state(df: DataFrame) -> DataFrame:
        return materialize(df.drop(BEFORE), **ZSTD_PARQUET_OPTIONS)

    delivered_dates = _get_delivered_dates(updates)
    affected_funds = AffectedFunds(delivered_dates, warehouse.part_of(name))
    new_value, old_value = (
        F.struct(f"{prefix}transaction_amount", f"{prefix}fund_size")
        for prefix in ("", f"{BEFORE}.")
    )
    figures = resolve_state(
        updates[0], affected_funds.matching(delivered_dates.select("fund_name"))
    )
    figures = materialize_state(
        figures.withColumn("has_moved", F.isnull(BEFORE) | (new_value != old_value))
    )

    changed_figures = figures.filter("has_moved")
    stale_keys = affected_funds.narrowed(
        lambda df: _filter_stale_rows(df, delivered_dates, changed_figures)
    )
    state = [
        figures,
        *[
            materialize_state(resolve_state(update, stale_keys))
            for update in updates[1:]
        ],
    ]

    def write_live_table() -> None:
        if key == HOLDING_DATE_KEY:
            # The table has one row per valuation, so there are no deletes and changes can be found without reading it.
            rescaled = _filter_stale_rows(
                state[1].filter(~F.col(IS_NEW)),
                delivered_dates.limit(0),
                changed_figures,
            )
            warehouse.upsert(
                name, compute(figures, state[1].filter(IS_NEW).union(rescaled)), key
            )
        else:
            sync_rows(
                warehouse, name, stale_keys.narrow(compute(*state)), key, stale_keys
            )

    state_writers = [
        partial(store_winners, warehouse, update.state, df, update.key)
        for update, df in zip(updates, state)
    ]
    run_concurrently(warehouse.spark, write_live_table, *state_writers)


def _maintain_live_table(
    warehouse: Warehouse,
    name: str,
    key: list[str],
    updates: list[_StateUpdate],
    compute: Callable[..., DataFrame],
) -> None:
    """Keep table ``name`` in sync with ``compute`` applied to the current fund figures and, if given, company valuations.

    Each live table has its own state tables, so jobs sharing a warehouse cannot consume each other's changes.
    """
    updates = [
        update._replace(state=f"{name}_state/{update.state}") for update in updates
    ]
    if name in warehouse:
        _apply_increment(warehouse, name, key, updates, compute)
    else:
        _initialize_live_table(warehouse, name, updates, compute)


def update_fund_nav(warehouse: Warehouse, fund_deliveries: DataFrame) -> None:
    """Apply raw fund deliveries to ``live/fund_nav``, inserting, updating or deleting rows as needed."""

    def compute_fund_nav(figures: DataFrame) -> DataFrame:
        return roll_forward(figures).select(
            *FUND_DATE_KEY, "valuation_date", "valuation_amount", "nav"
        )

    _maintain_live_table(
        warehouse,
        FUND_NAV,
        FUND_DATE_KEY,
        [_fund_figures_update(fund_deliveries, NAV_TYPES, with_sizes=False)],
        compute_fund_nav,
    )


def update_company_nav(
    warehouse: Warehouse, fund_deliveries: DataFrame, company_deliveries: DataFrame
) -> None:
    """Apply raw deliveries to ``live/company_nav``."""

    def compute_nav_rows(figures: DataFrame, valuations: DataFrame) -> DataFrame:
        measures = [
            "company_valuation",
            "fund_size",
            "cumulative_commitment_amount",
            "investor_company_nav",
        ]
        return _compute_company_nav(figures, valuations).select(
            *HOLDING_DATE_KEY, *measures
        )

    updates = [
        _fund_figures_update(fund_deliveries, [COMMITMENT], with_sizes=True),
        _valuations_update(company_deliveries),
    ]
    _maintain_live_table(
        warehouse, COMPANY_NAV, HOLDING_DATE_KEY, updates, compute_nav_rows
    )


def update_open_breaks(
    warehouse: Warehouse,
    fund_deliveries: DataFrame,
    company_deliveries: DataFrame,
    tolerance: Decimal,
) -> None:
    """Apply raw deliveries, then insert, update or delete the breaks for dates where fund or company NAV changed."""

    def compute_breaks(figures: DataFrame, valuations: DataFrame) -> DataFrame:
        reconciled = reconcile(
            roll_forward(figures), _compute_company_nav(figures, valuations), tolerance
        )
        return reconciled.filter(F.abs("residual") > tolerance).drop(
            "company_rows", "status"
        )

    figures_update = _fund_figures_update(
        fund_deliveries, [COMMITMENT, *NAV_TYPES], with_sizes=True
    )
    _maintain_live_table(
        warehouse,
        OPEN_BREAKS,
        FUND_DATE_KEY,
        [figures_update, _valuations_update(company_deliveries)],
        compute_breaks,
    )


def read_snapshot_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the fund and company snapshots as deliveries for the initial load of the live tables."""
    return [
        snapshot_to_delivery(read_table(spark, data_dir, name))
        for name in ("fund_data", "company_data")
    ]


def incremental_company_nav(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Keep commitment-based company NAV up to date as valuations, commitments and fund sizes arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction():
        if COMPANY_NAV not in warehouse:
            update_company_nav(warehouse, *read_snapshot_deliveries(spark, data_dir))
    deltas = [
        read_table(spark, data_dir, name) for name in ("fund_deltas", "company_deltas")
    ]
    apply_increments(
        warehouse,
        COMPANY_NAV,
        deltas,
        partial(update_company_nav, warehouse),
        increments,
    )
    return warehouse.read(COMPANY_NAV)
