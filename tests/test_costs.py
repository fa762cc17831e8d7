"""A job costs what it changes: what it reads, what it writes and what it leaves behind."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from fundnav.history.reported_nav import company_nav_as_known_at, nav_as_known_at
from fundnav.operators import sets
from fundnav.plans import increments
from fundnav.plans.build import ensure_model_warehouse
from fundnav.plans.landing import land_fund_files
from fundnav.plans.layers import read_models
from fundnav.plans.live_nav import incremental_company_nav
from fundnav.plans.merge import merge_fund_transactions
from fundnav.quality.checks import find_offenders
from fundnav.quality.suite import all_checks
from fundnav.session import (
    coalesce_small_table,
    materialize,
    get_scratch_dir,
    stored_bytes,
)
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse
from fundnav.streaming.nav import (
    stream_break_alerts,
    stream_current_holdings,
    stream_fund_nav,
)
from tests.compare import assert_matches_sql, values
from tests.measure import recorded_scans
from tests.rows import Q1, Q2, Q3, Q4, add_rows, company_row, delivery_row, fund_row
from tests.worked_example import COMPANY_ROWS, FUND_ROWS


def get_physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def list_paths(folder: str) -> set[Path]:
    return set(Path(folder.removeprefix("file:")).rglob("*"))


@pytest.mark.parametrize(
    "job", [merge_fund_transactions, incremental_company_nav, stream_break_alerts]
)
def test_one_delivery_reads_one_part_and_leaves_no_intermediates(
    spark, tables, warehouse_dir, monkeypatch, job
):
    places = [
        (day, {"fund_name": f"Fund {number}"})
        for day in (Q1, Q2, Q3, Q4)
        for number in range(9)
    ]
    data_dir = tables(
        fund_data=[fund_row("Valuation", day, 5, **fund) for day, fund in places],
        company_data=[company_row(2, day, 50, **fund) for day, fund in places],
    )
    job(spark, data_dir, warehouse_dir)
    add_rows(
        data_dir,
        "fund_deltas",
        [delivery_row(fund_row("Commitment", Q2, 100, fund_name="Fund 3"), 1)],
    )
    scratch = Path(get_scratch_dir(spark).removeprefix("file:")).parent
    intermediates = set(scratch.glob("*"))
    parts = set()
    scan = Warehouse._scan

    def recording(warehouse, table, folders, *others):
        if warehouse._in_transaction:
            parts.update(folder.partition("/")[2] for folder in folders)
        return scan(warehouse, table, folders, *others)

    monkeypatch.setattr(Warehouse, "_scan", recording)
    assert_matches_sql(job(spark, data_dir, warehouse_dir), job.__name__, data_dir)
    assert (
        len(parts)
        == 1
        < len({path.name for path in Path(warehouse_dir).rglob("_part=*")})
    )
    assert set(scratch.glob("*")) == intermediates

    stored = list_paths(warehouse_dir)
    parts.clear()
    job(spark, data_dir, warehouse_dir)
    assert (list_paths(warehouse_dir), parts) == (stored, set())


@pytest.fixture(scope="module")
def many_funds(spark) -> DataFrame:
    """5,000 funds with 48 monthly valuations each, of the fund and of its one company."""
    return spark.range(5_000 * 48).selectExpr(
        "id AS record_id",
        "1L AS batch_id",
        "timestamp'2022-01-01 00:00:00Z' AS extracted_at",
        "concat('Fund ', id % 5000) AS fund_name",
        "cast(1000 AS decimal(18, 2)) AS fund_size",
        "id AS company_id",
        "'Valuation' AS transaction_type",
        "cast(1 AS decimal(10, 6)) AS transaction_index",
        "last_day(add_months(date'2018-01-01', int(id div 5000))) AS transaction_date",
        "cast(id % 97 AS decimal(18, 4)) AS transaction_amount",
        *[
            f"'any' AS {name}"
            for name in ("source_system", "company_name", "sector", "country", "region")
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        incremental_company_nav,
        stream_break_alerts,
        stream_fund_nav,
        stream_current_holdings,
    ],
)
def test_a_delivery_for_50_of_5000_funds_reads_little_of_the_state(
    spark, tables, warehouse_dir, many_funds, job
):
    data_dir = tables()
    for name in (
        ["company_deltas"]
        if job is stream_current_holdings
        else ["fund_data", "company_data"]
    ):
        many_funds.write.mode("append").parquet(f"{data_dir}/{name}.parquet")
    job(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    state_rows = sum(warehouse.read(name).count() for name in warehouse)

    funds = [{"fund_name": f"Fund {number}"} for number in range(0, 5_000, 100)]
    fund_rows = [
        fund_row(kind, Q1, 100, **fund)
        for fund in funds
        for kind in ("Commitment", "Call")
    ]
    for name, rows in {
        "fund_deltas": fund_rows,
        "company_deltas": [company_row(7, Q2, 5, **f) for f in funds],
    }.items():
        add_rows(
            data_dir,
            name,
            [
                delivery_row(row, -number, batch_id=2)
                for number, row in enumerate(rows, 1)
            ],
        )
    with recorded_scans(spark) as scans:
        updated = job(spark, data_dir, warehouse_dir)
    assert 50 * 48 < sum(scan.rows for scan in scans) < state_rows / 10
    assert_matches_sql(updated, job.__name__, data_dir)


def test_the_number_of_parts_follows_the_size_of_the_input(
    spark, small_dir, monkeypatch
):
    rows = read_table(spark, small_dir, "company_data")
    assert increments.fund_partition_options(rows)["split_by"].endswith(" 8)")
    monkeypatch.setattr(increments, "BYTES_PER_PART", stored_bytes(rows) / 49.9)
    assert increments.fund_partition_options(rows, rows)["split_by"].endswith(" 100)")
    assert increments.fund_partition_options(
        spark.createDataFrame([("Fund",)], "fund_name string")
    )["split_by"].endswith(" 8)")


def test_an_increment_with_too_many_funds_to_list_gives_the_same_rows(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(increments, "MAX_LISTED_FUNDS", 1)
    assert_matches_sql(
        incremental_company_nav(spark, messy_dir), "incremental_company_nav", messy_dir
    )


def test_listed_funds_are_still_found_after_a_compaction(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("fundnav.sources.warehouse.MAX_PENDING_UPSERTS", 1)
    assert_matches_sql(
        incremental_company_nav(spark, messy_dir, increments=3),
        "incremental_company_nav",
        messy_dir,
    )


def test_loading_the_same_files_again_adds_nothing(spark, messy_dir, warehouse_dir):
    land_fund_files(spark, messy_dir, warehouse_dir)
    stored = list_paths(warehouse_dir)
    land_fund_files(spark, messy_dir, warehouse_dir)
    assert list_paths(warehouse_dir) == stored


@pytest.mark.parametrize("job", [nav_as_known_at, company_nav_as_known_at])
def test_past_nav_reads_only_the_extracts_that_it_needs(
    spark, small_dir, settings, job
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    filters = re.findall(
        r"PushedFilters: (\[.*\]), ReadSchema", get_physical_plan(job(spark, small_dir))
    )
    assert filters and all(
        re.search(r"(In|EqualTo)\(extracted_at", pushed) for pushed in filters
    )


def test_a_fact_that_passes_is_scanned_three_times(
    spark, tables, warehouse_dir, settings, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    data_dir = tables(fund_data=FUND_ROWS, company_data=COMPANY_ROWS)
    model = read_models(
        ensure_model_warehouse(spark, data_dir, warehouse_dir, rebuild=True)
    )
    scans, write = Counter(), DataFrameWriter.parquet

    def counting(writer, *arguments, **options):
        scans.update(
            re.findall(r"presentation/(fct_\w+)/write", get_physical_plan(writer._df))
        )
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", counting)
    assert materialize(find_offenders(model, all_checks())).isEmpty()
    assert list(scans.values()) == [3] * 5


def test_only_a_small_table_is_read_in_fewer_tasks(spark):
    stored = materialize(spark.range(1_000, numPartitions=8))
    assert (
        values(
            coalesce_small_table(stored).select(F.spark_partition_id().alias("task")),
            "task",
        )
        == [0] * 1_000
    )
    assert coalesce_small_table(stored, task_bytes=1) is stored


def test_items_that_every_set_holds_propose_a_linear_number_of_pairs(
    spark, monkeypatch
):
    proposed, propose = Counter(), sets._propose

    def counting(*arguments):
        pairs = propose(*arguments)
        proposed[count] += pairs.count()
        return pairs

    monkeypatch.setattr(sets, "_propose", counting)
    for count in (100, 400):
        members = [(owner, item) for owner in range(count) for item in (-1, -2, owner)]
        candidates = spark.createDataFrame(members, "owner int, item int")
        queries = spark.createDataFrame(
            [*members, (count, -1), (count, -2)], "owner int, item int"
        )
        matches = values(
            sets.find_best_matches(queries, candidates, tile_size=30),
            "owner",
            "match",
            "shared",
        )
        assert matches == [(owner, owner, 3) for owner in range(count)] + [
            (count, 0, 2)
        ]
    assert proposed == {100: 101, 400: 401}
