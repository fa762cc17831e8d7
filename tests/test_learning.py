"""Tests for the ML models: accuracy on held-out rows and absence of data leakage."""

import math
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from fundnav.learning.anomalies import valuation_anomalies
from fundnav.learning.forecast import forecast_valuations, valuation_forecast
from fundnav.learning.restatements import predict_restatements, restatement_risk
from fundnav.learning.sectors import sector_imputation
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import current_holdings
from tests.compare import run_crosscheck_sql, values
from tests.messy import QUARTER_ENDS
from tests.rows import company_row, fund_row

BASE_DATES = [
    date(2023, 12, 31),
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
]
NEXT_QUARTER = dict(zip(BASE_DATES, [*BASE_DATES[1:], date(2024, 12, 31)]))


def test_forecast_beats_no_change_baseline(spark, medium_dir):
    rows = (
        valuation_forecast(spark, medium_dir)
        .filter("actual_valuation IS NOT NULL")
        .collect()
    )

    def mean_abs_log_error(column: str) -> float:
        return mean(
            abs(math.log(float(row[column]) / float(row.actual_valuation)))
            for row in rows
        )

    assert len(rows) > 1000 and mean_abs_log_error(
        "predicted_valuation"
    ) < 0.9 * mean_abs_log_error("base_valuation")


def test_forecast_covers_every_positive_base_valuation(spark, messy_dir):
    valuations = {
        (row["fund_name"], row["company_id"], row["report_date"]): row[
            "company_valuation"
        ]
        for row in run_crosscheck_sql("current_holdings", messy_dir).to_pylist()
        if row["company_id"]
        and row["company_name"] != "Other Assets"
        and (row["company_valuation"] or 0) > 0
    }
    expected = [
        (*key, valuations[key], valuations.get((*key[:2], NEXT_QUARTER[key[2]])))
        for key in valuations
        if key[2] in BASE_DATES
    ]
    rows = valuation_forecast(spark, messy_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert all(0 < row.predicted_valuation < math.inf for row in rows)


def test_forecast_does_not_leak_future_rows(spark, small_dir):
    holdings_df = current_holdings(
        Snapshot(spark, small_dir).staged_companies, "company_name", "sector"
    )

    def predict(df):
        forecast_df = forecast_valuations(df, BASE_DATES[0], date(2024, 12, 31))
        return values(
            forecast_df.filter(F.col("base_date") == BASE_DATES[0]),
            "predicted_valuation",
        )

    assert predict(
        holdings_df.filter(F.col("report_date") <= BASE_DATES[0])
    ) == pytest.approx(predict(holdings_df))


def test_restatement_risk_ranks_restated_valuations_higher(spark, medium_dir):
    rows = values(restatement_risk(spark, medium_dir), "risk", "was_restated")
    positive_scores, negative_scores = (
        [risk for risk, outcome in rows if outcome is label] for label in (True, False)
    )
    roc_auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert len(rows) > 500 and 0 < rows[0][0] and rows[-1][0] < 1 and roc_auc > 0.8


def test_restatement_risk_does_not_leak_future_versions_or_dates(spark, small_dir):
    fund_df = Snapshot(spark, small_dir).fund_data
    point_in_time_df = fund_df.filter(
        "transaction_date < '2023-01-01' OR (transaction_index <= 1 AND transaction_date <= '2023-06-30')"
    )

    def predict_risks(df):
        predictions_df = predict_restatements(df, date(2023, 1, 1), date(2023, 12, 31))
        return {row[:2]: row.risk for row in predictions_df.collect()}

    point_in_time_risks = predict_risks(point_in_time_df)
    full_risks = predict_risks(fund_df)
    assert point_in_time_risks and point_in_time_risks == pytest.approx(
        {key: full_risks[key] for key in point_in_time_risks}
    )


def test_sector_imputation_meets_holdout_accuracy_threshold(spark, medium_dir):
    rows = sector_imputation(spark, medium_dir).collect()
    is_correct = [
        row.known_sector == row.predicted_sector for row in rows if row.known_sector
    ]
    assert len(is_correct) > 200 and mean(is_correct) > 0.65
    assert all(row.predicted_sector for row in rows)


def test_sector_imputation_uses_training_labels_only(spark, tables):
    train_date = date(2022, 12, 31)
    holdout_date = date(2023, 3, 31)
    rows = [
        company_row(
            2,
            train_date,
            1,
            company_name="Arden Clinics",
            sector="Health",
            fund_name="A",
        ),
        company_row(
            3, train_date, 1, company_name="Borel Solar", sector="Energy", fund_name="B"
        ),
        company_row(
            4, train_date, 1, company_name="Corin Wind", sector="Energy", fund_name="B"
        ),
        company_row(
            5,
            holdout_date,
            1,
            company_name="Delt CLINICS",
            sector="Secret",
            fund_name="A",
        ),
        company_row(
            6, train_date, 1, company_name="Delt Solar", sector="N/A", fund_name="C"
        ),
        company_row(7, None, 1, company_name=None, sector=" ", fund_name=None),
        company_row(8, holdout_date, 1, company_name="Other Assets"),
        company_row(None, holdout_date, 1),
    ]
    imputed_df = sector_imputation(spark, tables(company_data=rows))
    actual = values(imputed_df, "company_id", "known_sector", "predicted_sector")
    assert actual == [(5, "Secret", "Health"), (6, None, "Energy"), (7, None, "Energy")]


@pytest.mark.parametrize(
    "history",
    [[], [date(2022, 9, 30), date(2022, 12, 31)]],
    ids=["no history", "one example"],
)
def test_models_handle_little_or_no_training_data(spark, tables, history):
    days = [*history, date(2023, 12, 31)]
    data_dir = tables(
        fund_data=[fund_row("Valuation", day, None) for day in days],
        company_data=[company_row(2, day, 50, sector=None) for day in days],
    )
    assert values(valuation_forecast(spark, data_dir), "predicted_valuation") == [50]
    assert 0 < values(restatement_risk(spark, data_dir), "risk")[0] < 0.5
    assert values(
        sector_imputation(spark, data_dir), "company_id", "predicted_sector"
    ) == [(2, None)]


def test_labels_injected_anomalies_but_not_adjacent_valuations(spark, tables):
    baseline = [1_000_000 + 20_000 * quarter for quarter in range(6)]
    injected_valuations = {
        2: {3: baseline[3] * 1000},
        3: {0: baseline[0] // 100},
        4: {2: -baseline[2]},
        5: {2: baseline[1], 3: baseline[1]},
        6: {4: 0, 5: 0},
        7: {5: baseline[5] * 4},
        8: {3: None},
        9: {4: baseline[3]},
        10: {1: baseline[1] * 1000, **dict.fromkeys(range(2, 6))},
    }
    rows = [
        company_row(
            company_id,
            day,
            injected_valuations.get(company_id, {}).get(quarter, baseline[quarter]),
        )
        for company_id in range(2, 40)
        for quarter, day in enumerate(QUARTER_ENDS[:6])
    ]
    scored_rows = valuation_anomalies(spark, tables(company_data=rows)).collect()
    assert len(scored_rows) == len(rows) - 5
    anomalies = [
        (row.company_id, QUARTER_ENDS.index(row.report_date), row.anomaly)
        for row in scored_rows
        if row.anomaly
    ]
    assert sorted(anomalies) == [
        (2, 3, "unit_slip"),
        (3, 0, "unit_slip"),
        (4, 2, "sign_flip"),
        (5, 2, "stale_mark"),
        (5, 3, "stale_mark"),
        (6, 4, "write_off"),
        (7, 5, "unusual_move"),
        (9, 4, "stale_mark"),
        (10, 1, "unit_slip"),
    ]


def test_unchanged_valuation_is_not_stale_when_most_peers_are_unchanged(spark, tables):
    rows = [
        company_row(company_id, day, 100)
        for company_id in range(2, 40)
        for day in QUARTER_ENDS[:3]
    ]
    assert values(valuation_anomalies(spark, tables(company_data=rows)), "anomaly") == [
        None
    ] * len(rows)
