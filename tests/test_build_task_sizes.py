"""Tests that the task count for NAV fact builds scales with the number of holdings, so per-task sorts do not spill."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundnav.jobs import get_all_jobs
from fundnav.plans.layers import stored_name
from fundnav.sources.warehouse import Warehouse
from tests.compare import values
from tests.rows import Q1, at, company_row, extract_rows, fund_row

JOBS = [
    "selective_rebuild",
    "refresh_model",
    "gated_publication",
]


@pytest.mark.parametrize("job", JOBS)
def test_nav_fact_partition_sizes_are_bounded(
    spark, tables, warehouse_dir, large_tables, monkeypatch, job
):
    monkeypatch.setattr("fundnav.operators.skew.ROWS_PER_TASK", 2_000)
    funds = [{"fund_name": f"Fund {i}"} for i in range(1_000)]
    fund_rows = [
        fund_row(transaction_type, Q1, 100, **fund)
        for fund in funds
        for transaction_type in ("Commitment", "Valuation")
    ]
    company_rows = [
        company_row(company_id, Q1, 5, **fund)
        for fund in funds
        for company_id in range(20)
    ]
    data_dir = tables(
        fund_data=fund_rows,
        company_data=company_rows,
        fund_extracts=extract_rows(at(1), *fund_rows),
        company_extracts=extract_rows(at(1), *company_rows),
    )
    get_all_jobs()[job](spark, data_dir, warehouse_dir)
    for table in ("fct_company_nav", "fct_company_nav_implied"):
        df = Warehouse(spark, warehouse_dir).read(stored_name(table))
        rows_per_file = Counter(
            values(df.select(F.input_file_name().alias("file")), "file")
        )
        assert rows_per_file.total() == 20_000 and max(rows_per_file.values()) < 4_000
