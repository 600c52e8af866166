"""Tests for model accuracy on holdout data, data leakage, determinism and edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from subtally.forecasting import queries
from subtally.forecasting.evaluation import probability_quality
from subtally.forecasting.rate_model import fit_rate_model
from subtally.forecasting.segments import refine_centroids
from subtally.operators.frames import create_small_df
from subtally.sources.raw import SOURCE_COLUMNS
from subtally.sources.tables import Table
from tests.support import collect_sorted, write_tables

# Maps each model to the reference query, filter and projection that give its holdout keys and labels.
HELD_OUT = {
    "churn_risk": (
        "subscription_periods",
        "start_date <= '2024-09-30' AND valid_date > '2024-09-30'",
        "subscription_id, (status = 'canceled' AND end_date <= '2024-12-31') IS TRUE",
    ),
    "payment_failure_risk": (
        "payment_facts",
        "payment_date >= '2024-10-01'",
        "payment_id, is_failed_payment = 1",
    ),
}


@pytest.fixture(scope="module")
def sample_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def small_tables(test_data):
    """Load the smallest sample and add a synthetic subscription paid long before its start date."""
    tables = {
        source: pd.read_parquet(test_data / "sf0.001" / f"raw_{source}.parquet")
        for source in SOURCE_COLUMNS
    }
    tables["subscriptions"].loc[-1] = [
        "prepaid",
        "2",
        "20",
        "2024-12-01",
        None,
        "active",
    ]
    tables["payments"].loc[-1] = [
        "advance",
        "prepaid",
        "500",
        "USD",
        "succeeded",
        "2024-03-01",
    ]
    return tables


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def collect_predictions(spark, name, directory, tables):
    data_dir = write_tables(
        directory,
        {source: table.itertuples(index=False) for source, table in tables.items()},
    )
    return {
        row[0]: row[-1] for row in getattr(queries, name)(spark, data_dir).collect()
    }


def is_after(column, cutoff):
    return (
        pd.to_datetime(column.str.strip(), format="%Y-%m-%d", errors="coerce") > cutoff
    )


@pytest.mark.parametrize(
    ("name", "least_area"), [("churn_risk", 0.66), ("payment_failure_risk", 0.62)]
)
def test_risk_models_meet_min_auc_and_report_metrics(
    spark, sample_dir, tmp_path, name, least_area
):
    scores = to_pandas(getattr(queries, name)(spark, sample_dir, str(tmp_path)))
    labels = scores.iloc[:, -2]
    probabilities = scores.iloc[:, -1]
    assert area_under_roc(labels, probabilities) >= least_area
    assert 1 / 1.5 <= probabilities.mean() / labels.mean() <= 1.5

    report = Table(spark, f"{tmp_path}/{name}/quality").read().first()
    expected = (
        len(scores),
        area_under_roc(labels, probabilities),
        labels.mean(),
        probabilities.mean(),
    )
    assert tuple(report) == pytest.approx(expected, abs=0.005)


def test_predicted_cash_correlates_with_actual_cash(spark, sample_dir):
    predictions = to_pandas(queries.ltv_prediction(spark, sample_dir))
    actual = predictions.actual_cash.astype(float)
    assert actual.rank().corr(predictions.predicted_cash.rank()) >= 0.65
    assert 1 / 1.5 <= predictions.predicted_cash.sum() / actual.sum() <= 1.5


def test_signup_forecast_captures_trend_and_seasonality(spark, test_data):
    forecast = to_pandas(queries.signup_forecast(spark, str(test_data / "sf0.1")))
    assert sorted(forecast.signup_day) == list(
        pd.date_range("2024-07-01", "2024-12-31").date
    )
    assert (
        forecast.predicted_signups - forecast.actual_signups
    ).abs().sum() <= 0.23 * forecast.actual_signups.sum()


@pytest.mark.parametrize(
    "days", [["2024-08-01"], ["2024-06-30"], ["2020-01-01", *["2024-06-29"] * 500]]
)
def test_signup_forecast_handles_sparse_history(spark, tmp_path, days):
    customers = [(str(i), day, None, None, None, None) for i, day in enumerate(days)]
    forecast = to_pandas(
        queries.signup_forecast(spark, write_tables(tmp_path, {"customers": customers}))
    )
    assert len(forecast) == 184 and forecast.predicted_signups.between(0, 100_000).all()
    assert forecast.predicted_signups.any() == (min(days) < "2024-07-01")


@pytest.mark.parametrize(
    ("name", "cutoff"),
    [
        ("churn_risk", "2024-09-30"),
        ("ltv_prediction", "2024-06-30"),
        ("signup_forecast", "2024-06-30"),
    ],
)
def test_predictions_ignore_post_cutoff_data_and_row_order(
    spark, tmp_path, small_tables, name, cutoff
):
    customers, periods, payments = (
        small_tables[table] for table in ("customers", "subscriptions", "payments")
    )
    periods = periods[~is_after(periods.start_date, cutoff)].copy()
    active_at_cutoff = is_after(periods.end_date, cutoff) | periods.end_date.isna()
    periods.loc[active_at_cutoff, ["end_date", "status"]] = ["2024-11-05", "canceled"]
    payments = payments[~is_after(payments.payment_date, cutoff)]
    modified = {
        "customers": (
            customers[~is_after(customers.signup_date, cutoff)]
            if name == "signup_forecast"
            else customers
        ),
        "subscriptions": periods,
        "payments": pd.concat(
            [payments, payments.assign(status="failed", payment_date="2024-11-04")]
        ),
    }
    shuffled = {
        source: table.sample(frac=1, random_state=1)
        for source, table in (small_tables | modified).items()
    }
    assert collect_predictions(
        spark, name, tmp_path / "a", shuffled
    ) == collect_predictions(spark, name, tmp_path / "b", small_tables)


def test_failure_risk_ignores_same_day_and_future_statuses(
    spark, tmp_path, small_tables
):
    payments = small_tables["payments"].copy()
    payments.loc[is_after(payments.payment_date, "2024-11-14"), "status"] = "failed"
    later_ids = set(payments[is_after(payments.payment_date, "2024-11-15")].payment_id)
    before = collect_predictions(
        spark, "payment_failure_risk", tmp_path / "a", small_tables
    )
    after = collect_predictions(
        spark,
        "payment_failure_risk",
        tmp_path / "b",
        small_tables | {"payments": payments},
    )
    changed_ids = {
        payment_id for payment_id in before if before[payment_id] != after[payment_id]
    }
    assert changed_ids and changed_ids <= later_ids


def test_rate_model_recovers_true_rates(spark):
    train_df = spark.range(30_000).select(
        (col("id") % 3).alias("kind"), (col("id") % 100).alias("draw")
    )
    outcome = (col("draw") < 10 + 30 * col("kind")).cast("int")
    model = fit_rate_model(train_df, "binomial", outcome, ["kind"], penalty=1e-6)
    rates = [
        rate
        for (rate,) in collect_sorted(spark.range(3).toDF("kind").select(model.rate()))
    ]
    assert rates == pytest.approx([0.1, 0.4, 0.7], abs=1e-3)


@pytest.mark.parametrize(
    ("family", "countries"),
    [("binomial", 60), ("binomial", 5_000), ("gaussian", 5_000)],
)
def test_rate_model_fits_one_weight_per_category(spark, family, countries):
    train_df = spark.range(countries * 10).select(
        (col("id") % countries).alias("country"), "id"
    )
    outcome = (col("id") < countries * when(col("country") == 39, 8).otherwise(1)).cast(
        "int"
    )
    model = fit_rate_model(train_df, family, outcome, ["country"], penalty=1e-8)
    assert len(model.level_weights["country"]) == countries
    rates = [
        rate
        for (rate,) in collect_sorted(
            spark.range(38, 41).toDF("country").select(model.rate())
        )
    ]
    assert rates == pytest.approx([0.1, 0.1, 0.8], abs=0.03)


def test_churn_model_trains_on_full_history(spark, tmp_path):
    def make_period(id_prefix, plan, *dates_and_status):
        return (f"{id_prefix}-{plan}", None, plan, *dates_and_status)

    history = [
        make_period(n, "1", "2020-03-15", "2020-04-15", "canceled") for n in range(50)
    ]
    history += [
        make_period(n, "2", "2020-03-15", "2020-04-15", "superseded") for n in range(50)
    ]
    active = [make_period("new", plan, "2024-09-15", None, "active") for plan in "12"]
    plans = [(plan, "Plan", "1", "10", "monthly") for plan in "12"]
    scores_df = queries.churn_risk(
        spark,
        write_tables(tmp_path, {"plans": plans, "subscriptions": history + active}),
    )
    assert [
        round(prob, 1)
        for _, prob in collect_sorted(scores_df, "subscription_id", "churn_probability")
    ] == [1.0, 0.0]


def test_auc_distinguishes_nearly_equal_scores(spark):
    rows = [(False, 0.500001), (True, 0.500002), (False, 0.500002)]
    scores_df = create_small_df(spark, rows, "churned boolean, score double")
    assert (
        probability_quality(scores_df, "churned", "score").first().area_under_roc
        == 0.75
    )


def test_centroids_converge_to_exact_cluster_means(spark):
    points_df = create_small_df(
        spark, [(0.01,), (0.04,), (1.0,), (5.02,), (5.03,)], "value double"
    )
    assert refine_centroids(points_df, [[0.0], [1.0], [99.0]]) == [
        [0.35],
        [5.025],
        [99.0],
    ]


def test_identical_customers_are_assigned_to_first_segment(spark, tmp_path):
    customers = [(str(i), "2024-01-01", None, None, None, None) for i in range(3)]
    segments_df = queries.customer_segments(
        spark, write_tables(tmp_path, {"customers": customers})
    )
    assert collect_sorted(segments_df, "segment_no") == [(1,)] * 3


@pytest.mark.parametrize(
    "name",
    ["churn_risk", "payment_failure_risk", "ltv_prediction", "customer_segments"],
)
def test_empty_input_returns_no_predictions(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_tables(tmp_path, {})).isEmpty()
