"""A resumed job equals a fresh one: when input comes late or in pieces, and when jobs share a warehouse."""

from datetime import date

import pytest

from fundnav.cli import main
from fundnav.history.dimensions import company_history_scd2, fund_history_scd2
from fundnav.plans.landing import files_to_company_nav, land_fund_files, landing_rejects
from fundnav.plans.layers import stored_name
from fundnav.plans.live_nav import incremental_company_nav
from fundnav.plans.publication import PUBLICATION_RUNS, gated_publication
from fundnav.sources.warehouse import Warehouse
from fundnav.streaming.nav import stream_break_alerts, stream_fund_nav
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.messy import generate_messy_tables
from tests.rows import Q1, add_rows, at, company_row, extract_rows, fund_row

FUND_ROWS = [fund_row("Commitment", Q1, 100), fund_row("Valuation", Q1, 5)]


def test_the_gate_takes_in_a_late_extract_and_the_second_half_of_another(
    spark, tables, warehouse_dir
):
    data_dir = tables(fund_extracts=extract_rows(at(3), *FUND_ROWS))

    def run() -> tuple[list[tuple], list[int]]:
        outcomes = gated_publication(
            spark, data_dir, warehouse_dir, register_views=True
        )
        return values(outcomes, *outcomes.columns), values(
            spark.table("presentation.fct_company_nav"), "company_id"
        )

    assert run() == ([(at(3), 0, True, at(3), 0)], [])
    add_rows(
        data_dir,
        "company_extracts",
        extract_rows(at(3), company_row(2, Q1, 50), company_row(3, Q1, 60)),
    )
    assert run() == ([(at(3), 0, True, at(3), 2)], [2, 3])

    add_rows(data_dir, "fund_extracts", extract_rows(at(2), *FUND_ROWS))
    add_rows(data_dir, "company_extracts", extract_rows(at(2), company_row(4, Q1, 50)))
    february = (at(2), 0, True, at(2), 1)
    assert run() == ([february, (at(3), 0, True, at(3), 2)], [2, 3])
    assert (
        main(
            [
                "gated_publication",
                data_dir,
                "--warehouse-dir",
                warehouse_dir,
                "--show",
                "0",
            ]
        )
        == 0
    )

    add_rows(
        data_dir,
        "fund_extracts",
        extract_rows(at(3), fund_row("Call", date(2030, 1, 1), 1)),
    )
    assert run() == ([february, (at(3), 1, False, at(2), 1)], [4])
    assert (
        main(
            [
                "gated_publication",
                data_dir,
                "--warehouse-dir",
                warehouse_dir,
                "--show",
                "0",
            ]
        )
        == 1
    )


def test_nothing_is_served_once_the_only_extract_turns_out_to_fail(
    spark, tables, warehouse_dir
):
    data_dir = tables(fund_extracts=extract_rows(at(3), *FUND_ROWS))
    gated_publication(spark, data_dir, warehouse_dir)
    assert stored_name("dim_fund") in Warehouse(spark, warehouse_dir)
    add_rows(
        data_dir, "company_extracts", extract_rows(at(3), company_row(None, Q1, 50))
    )
    gated_publication(spark, data_dir, warehouse_dir)
    assert list(Warehouse(spark, warehouse_dir)) == [PUBLICATION_RUNS]


@pytest.mark.parametrize(
    "job, table, row",
    [
        (fund_history_scd2, "fund_extracts", fund_row("Call", Q1, 1)),
        (company_history_scd2, "company_extracts", company_row(2, Q1, 1)),
    ],
)
def test_a_history_takes_in_late_and_split_extracts(
    spark, tables, warehouse_dir, job, table, row
):
    def located(month: int, country: str | None) -> list[dict]:
        return extract_rows(at(month), row | {"country": country})

    def history(data_dir: str) -> list[tuple]:
        return values(
            job(spark, data_dir, warehouse_dir),
            "version",
            "country",
            "valid_from",
            "valid_to",
            "is_current",
        )

    data_dir = tables(**{table: located(1, "Spain") + located(3, "Spain")})
    unchanged = [(1, "Spain", at(1), None, True)]
    assert history(data_dir) == unchanged
    with pytest.raises(ValueError, match="merged before"):
        history(tables(**{table: located(2, None)}))

    add_rows(data_dir, table, located(2, None))
    moved_back = [
        (1, "Spain", at(1), at(2), False),
        (2, None, at(2), at(3), False),
        (3, "Spain", at(3), None, True),
    ]
    assert history(data_dir) == moved_back

    # The rest of February contradicts its first part, so that extract now says nothing.
    add_rows(data_dir, table, located(2, "Italy"))
    assert history(data_dir) == unchanged
    assert_matches_sql(job(spark, data_dir, warehouse_dir), job.__name__, data_dir)


def test_the_live_jobs_share_a_warehouse_in_either_order(spark, tables, warehouse_dir):
    messy = generate_messy_tables(seed=3)
    deltas = ["fund_deltas", "company_deltas"]
    data_dir = tables(**messy | {name: messy[name][:60] for name in deltas})
    turns = [
        [stream_break_alerts],
        [incremental_company_nav, stream_fund_nav, stream_break_alerts],
    ]
    turns.append(turns[1][::-1])
    for jobs, arriving in zip(turns, [slice(60, 100), slice(100, None), slice(0)]):
        for job in jobs:
            assert_matches_sql(
                job(spark, data_dir, warehouse_dir), job.__name__, data_dir
            )
        for name in deltas:
            add_rows(data_dir, name, messy[name][arriving])


def test_verified_and_unverified_loads_share_a_warehouse(
    spark, messy_dir, warehouse_dir
):
    assert_matches_sql(
        landing_rejects(spark, messy_dir, warehouse_dir), "landing_rejects", messy_dir
    )
    assert_same_rows(
        files_to_company_nav(spark, messy_dir, warehouse_dir),
        files_to_company_nav(spark, messy_dir),
    )
    assert_matches_sql(
        land_fund_files(spark, messy_dir, warehouse_dir), "land_fund_files", messy_dir
    )
