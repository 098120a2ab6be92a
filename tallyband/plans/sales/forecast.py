"""Forecast each location's daily net sales as its recent level times a chain-wide weekday seasonality factor.

Both are medians over all days, so the forecast is robust to outliers such as mistyped amounts without dropping any days.
"""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from tallyband.functions.dates import parse_day
from tallyband.operators.filters import filter_present
from tallyband.plans.sales.feeds import LOCATION_DAY
from tallyband.plans.sales.reports import daily_net_sales
from tallyband.sources.parquet import write_table
from tallyband.workspace import materialize

log = logging.getLogger(__name__)

# Half-life of the exponential decay that weights each day in a location's level.
HALF_LIFE_DAYS = 14
# Weight of the most recent day, scaled up because weights are integers.
FULL_WEIGHT = 1_000_000

WEEKDAYS = range(7)


def _history(daily_df: DataFrame, cutoff: dt.date) -> DataFrame:
    history_df = filter_present(daily_df, "net_sales_amount").filter(
        col("sales_date") <= lit(cutoff)
    )
    return history_df.withColumn("net", col("net_sales_amount").cast("double"))


def _normalize_history(history_df: DataFrame) -> DataFrame:
    """Add ``typical`` (the location's median absolute net), ``relative`` (net / typical) and a recency ``weight``."""
    location_window = Window.partitionBy("location_id")
    ratio = try_divide("net", "typical")
    age_days = datediff(F.max("sales_date").over(location_window), "sales_date")
    return (
        history_df.withColumn("typical", F.median(F.abs("net")).over(location_window))
        .withColumn(
            "weight",
            greatest(ceil(FULL_WEIGHT * F.pow(0.5, age_days / HALF_LIFE_DAYS)), lit(1)),
        )
        .withColumn("relative", ratio)
    )


def _weekday_factor(history_df: DataFrame) -> Column:
    """Return the chain-wide weekday seasonality factor for ``sales_date``, relative to a typical day. Always positive."""
    weekday = F.weekday("sales_date")

    def compute_factor(day: int) -> Column:
        median = percentile_approx(when(weekday == day, F.abs("relative")), 0.5)
        return when(median > 0, median).otherwise(1.0)

    return get(history_df.agg(array(*map(compute_factor, WEEKDAYS))).scalar(), weekday)


def forecast_net_sales(
    daily_df: DataFrame, cutoff: str | dt.date, horizon: int = 7
) -> DataFrame:
    """Forecast the ``horizon`` days after ``cutoff`` from daily net sales up to that date, and join the actuals."""
    cutoff_date = parse_day(cutoff)
    history_df = _normalize_history(_history(daily_df, cutoff_date))
    factor = _weekday_factor(history_df)
    level = percentile(col("net") / col("factor"), 0.5, col("weight"))
    forecast_dates = lit(
        [cutoff_date + dt.timedelta(days=offset) for offset in range(1, horizon + 1)]
    )
    forecasts_df = (
        history_df.withColumn("factor", factor)
        .groupBy("location_id")
        .agg(level.alias("level"))
        .withColumn("sales_date", explode(forecast_dates))
        .select(*LOCATION_DAY, (col("level") * factor).alias("forecast_amount"))
    )
    return forecasts_df.join(
        daily_df.withColumnRenamed("net_sales_amount", "actual_amount"),
        LOCATION_DAY,
        "left",
    )


def compute_forecast_errors(
    forecasts_df: DataFrame, daily_df: DataFrame, cutoff: str | dt.date
) -> DataFrame:
    """Return one row with the mean absolute error of the forecasts and of a seasonal naive baseline.

    The baseline uses the location's net sales from seven days earlier, falling back to its mean if missing.
    """
    history_df = _history(daily_df, parse_day(cutoff))
    prior_week_df = history_df.select(
        "location_id", date_add("sales_date", 7).alias("sales_date"), "net"
    )
    location_means_df = history_df.groupBy("location_id").agg(
        avg("net").alias("mean_net")
    )
    actual = col("actual_amount").cast("double")
    return (
        forecasts_df.join(prior_week_df, LOCATION_DAY, "left")
        .join(location_means_df, "location_id")
        .agg(
            count(actual).alias("actuals"),
            avg(F.abs(col("forecast_amount") - actual)).alias("forecast_error"),
            avg(F.abs(coalesce("net", "mean_net") - actual)).alias("baseline_error"),
        )
    )


def run_forecast_job(
    detail_df: DataFrame,
    promotion_df: DataFrame,
    cutoff: str | dt.date,
    output_dir: str,
) -> DataFrame:
    """Write and return the ``forecasts`` for the week after ``cutoff``; write and log their holdout ``errors``."""
    daily_df = materialize(daily_net_sales(detail_df, promotion_df), "daily-net-sales")
    forecasts_df = write_table(
        forecast_net_sales(daily_df, cutoff), f"{output_dir}/forecasts"
    )
    errors_df = write_table(
        compute_forecast_errors(forecasts_df, daily_df, cutoff), f"{output_dir}/errors"
    )
    log.info("%d actuals: mean absolute error %s, baseline %s", *errors_df.first())
    return forecasts_df
