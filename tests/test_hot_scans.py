"""Tests for the scans and routing involved in hot key handling. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from fundnav.operators.skew import profile_skew, route_by_skew
from fundnav.plans.catalog import catalog_build
from fundnav.session import materialize
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.measure import recorded_scans, recorded_stages


def route_hot_keys(df):
    def tag_route(route: str):
        return lambda routed_df: routed_df.withColumn("route", F.lit(route))

    return route_by_skew(
        df, ["name", "part"], tag_route("ordinary"), tag_route("hot"), hot_rows=50
    )


def test_build_samples_holdings_once_for_both_methods(
    spark, messy_dir, warehouse_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    sampled_holdings = []
    original_sample = dataframe_cls.sample

    def sample_spy(df, **options):
        sampled_holdings.append(
            any("fct_company_valuations" in file for file in df.inputFiles())
        )
        return original_sample(df, **options)

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    assert_matches_sql(
        catalog_build(spark, messy_dir, warehouse_dir), "catalog_build", messy_dir
    )
    assert sum(sampled_holdings) == 1


@pytest.mark.parametrize("hot_names", [1, 20])
def test_hot_route_skips_files_without_hot_keys(spark, hot_names):
    name_expr = f"string(if(id < 1000, id % {hot_names}, id)) AS name"
    routed_df = route_hot_keys(
        materialize(
            spark.range(10_000, numPartitions=10).selectExpr(name_expr, "0 AS part")
        )
    )
    with recorded_scans(spark) as scans:
        assert values(routed_df, "route") == ["hot"] * 1_000 + ["ordinary"] * 9_000
    assert sum(scan.rows for scan in scans) < 20_000


@pytest.mark.parametrize("most_names", [1, 1_000])
@pytest.mark.parametrize("hot_names", [[], [None], [None, "", 'Fonds d\'été "B"']])
def test_each_row_is_routed_exactly_once_by_key(
    spark, monkeypatch, hot_names, most_names
):
    monkeypatch.setattr("fundnav.operators.skew._MOST_NAMES", most_names)
    hot_rows = [(name, 1, "hot") for name in hot_names] * 60
    ordinary_rows = [
        (name, part, "ordinary")
        for name in [*hot_names, None, "Small"]
        for part in (None, 2, 2)
    ]
    expected_df = materialize(
        spark.createDataFrame(
            hot_rows + ordinary_rows, "name string, part int, route string"
        )
    )
    assert_same_rows(route_hot_keys(expected_df.drop("route")), expected_df)
    assert route_hot_keys(expected_df.drop("route").limit(0)).isEmpty()


def test_sampling_null_keys_does_not_increase_peak_memory(spark):
    def measure_peak_memory(name_expr: str) -> int:
        with recorded_stages(spark) as stages:
            profile_skew(
                spark.range(100, numPartitions=1).selectExpr(f"{name_expr} AS name"),
                ["name"],
                hot_rows=50,
            )
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory("string(nullif(id, 7))") <= measure_peak_memory(
        "string(id)"
    )
