"""Time series forecasts for MRR by segment and daily signups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    sequence,
    weekday,
    when,
)

from subtally.forecasting.rate_model import fit_rate_model
from subtally.functions.dates import AS_OF, DAY, month_end
from subtally.functions.money import sum_amount
from subtally.metrics.revenue import SEGMENT
from subtally.operators.frames import create_small_df, union_all
from subtally.operators.series import fill_gaps
from subtally.sources.scratch import materialize


def mrr_forecast(
    segment_flows: DataFrame, as_of: date = AS_OF, lookback: int = 12, horizon: int = 6
) -> DataFrame:
    """Forecast each segment's MRR by fitting a least-squares line to its last `lookback` month-end balances.

    Level and slope are weighted sums of those balances, so a single aggregation fits all segments.
    Negative forecasts are clipped to 0.
    """
    month = col("event_month")
    balances = [
        sum_amount("net_mrr_change", month <= month_end(as_of, n + 1 - lookback))
        for n in range(lookback)
    ]
    x_mean = (lookback - 1) / 2
    x_sum_squares = sum((n - x_mean) ** 2 for n in range(lookback))
    y_values = [col("balances")[n].cast("double") for n in range(lookback)]
    level = sum(y_values) / lookback
    slope = sum(y * (n - x_mean) for n, y in enumerate(y_values)) / x_sum_squares
    return (
        segment_flows.filter(month <= as_of)
        .groupBy(*SEGMENT)
        .agg(array(*balances).alias("balances"))
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            *SEGMENT,
            add_months(lit(as_of.replace(day=1)), "ahead").alias("forecast_month"),
            col("balances")[lookback - 1].alias("last_mrr"),
            greatest(level + slope * (col("ahead") + x_mean), lit(0.0)).alias(
                "forecast_mrr"
            ),
        )
    )


def signup_forecast(
    customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return predicted and actual daily signups from `start_date` through `end_date`.

    Fits a Poisson regression on earlier dates, with month and weekday effects. The trend is piecewise linear,
    with changepoints one year and six months before `start_date`, so the forecast follows recent growth.
    Positive growth is extrapolated linearly rather than exponentially, so a spike cannot cause a runaway forecast.
    """
    anchor = create_small_df(
        customers.sparkSession, [(start_date,)], "signup_date date"
    )
    counts = (
        union_all([customers.select("signup_date", "customer_id"), anchor])
        .groupBy(col("signup_date").alias("signup_day"))
        .agg(count("customer_id").alias("actual_signups"))
    )
    day = col("signup_day")
    changepoints = {
        f"years_after_bend_{days}": start_date - timedelta(days) for days in (365, 182)
    }
    trends = {
        name: greatest(datediff(day, lit(point)), lit(0)) / 365
        for name, point in changepoints.items()
    }
    trends["years"] = datediff(day, lit(start_date)) / 365
    daily = materialize(
        fill_gaps(counts, "signup_day", DAY, through=end_date, flows=["actual_signups"])
    ).withColumns({"month": F.month(day), "weekday": weekday(day), **trends})
    model = fit_rate_model(
        daily.filter(day < start_date),
        "poisson",
        col("actual_signups"),
        ["month", "weekday"],
        trends=list(trends),
    )
    years_ahead = (datediff(day, lit(start_date)) + 1) / 365
    drift = years_ahead * sum(model.slopes.values())
    predicted = model.rate() * when(drift > 0, 1 + drift).otherwise(exp(drift))
    frozen_trend_df = daily.filter(day >= start_date).withColumns(
        {name: col(name) - years_ahead for name in trends}
    )
    return frozen_trend_df.select(
        day, "actual_signups", predicted.alias("predicted_signups")
    )
