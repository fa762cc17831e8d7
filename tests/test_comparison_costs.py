"""Tests for the shuffle cost of joining the two stored NAV fact tables."""

from fundnav.domain import HOLDING_DATE_KEY
from fundnav.functions.keys import surrogate_key
from fundnav.reports.methods import (
    AGREES,
    METHOD_1_ONLY,
    METHOD_2_ONLY,
    compare_nav_facts,
)
from fundnav.session import materialize
from tests.compare import values
from tests.measure import recorded_stages

ROWS = 40_000
OWNERSHIP_TERM_COLUMNS = [
    "cumulative_commitment_amount",
    "fund_size",
    "fund_nav",
    "total_company_valuation",
]


def test_nav_fact_comparison_colocates_rows_by_holding(spark, large_tables):
    df = spark.range(ROWS, numPartitions=1).selectExpr(
        "id",
        "md5(string(id div 400)) AS fund_name",
        "nullif(id div 20, 7) AS company_id",
        "md5(string(-(id div 20))) AS company_name",
        "add_months(date'2015-03-31', int(id % 20 * 3)) AS report_date",
        *[
            f"cast(5 AS decimal(18, 2)) AS {name}"
            for name in (
                *OWNERSHIP_TERM_COLUMNS,
                "company_valuation",
                "investor_company_nav",
            )
        ],
    )
    fact_df = materialize(
        df.withColumn("company_nav_key", surrogate_key(*HOLDING_DATE_KEY))
    )
    with recorded_stages(spark) as stages:
        comparison_df = materialize(
            compare_nav_facts(
                fact_df.filter("id != 3"), fact_df.filter("id NOT IN (5, 145)")
            )
        )
    label_counts = dict(
        values(comparison_df.groupBy("comparison").count(), "comparison", "count")
    )
    assert label_counts == {AGREES: ROWS - 3, METHOD_1_ONLY: 2, METHOD_2_ONLY: 1}
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 50 * ROWS
