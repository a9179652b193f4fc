"""Revenue forecasting by merchant category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.analytics.revenue import build_category_time_series
from cardmart.functions.calendar import month_index

MIN_HISTORY_MONTHS = 24


def category_revenue_forecast(
    facts: DataFrame, categories: DataFrame, months_ahead: int = 6
) -> DataFrame:
    """Forecast monthly net revenue per MCC code using a linear trend and monthly seasonality.

    The least-squares fit has a closed form: the slope is estimated from the variation within each
    calendar month, and each month's intercept is set so that the line passes through its mean.
    """
    monthly_revenue = build_category_time_series(facts, categories, "month").select(
        "mcc_code",
        "date",
        month_index(F.col("date")).alias("x"),
        F.col("net_revenue").cast("double").alias("y"),
    )
    seasonal_stats = monthly_revenue.groupBy(
        "mcc_code", F.month("date").alias("season")
    ).agg(
        F.count("*").alias("months"),
        F.max("date").alias("last_month"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
    )
    mcc_window = Window.partitionBy("mcc_code")
    fitted = seasonal_stats.withColumns(
        {
            "months": F.sum("months").over(mcc_window),
            "last_month": F.max("last_month").over(mcc_window),
            "monthly_trend": F.try_divide(
                F.sum("sxy").over(mcc_window), F.sum("sxx").over(mcc_window)
            ),
        }
    )
    future_months = (
        fitted.filter(F.col("months") >= MIN_HISTORY_MONTHS)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))))
        .withColumn("month_start", F.add_months("last_month", "ahead"))
        .filter(F.month("month_start") == F.col("season"))
    )
    trend_offset = F.col("monthly_trend") * (
        month_index(F.col("month_start")) - F.col("mean_x")
    )
    forecast = (F.col("mean_y") + trend_offset).alias("forecast_revenue")
    return future_months.select("mcc_code", "month_start", forecast, "monthly_trend")
