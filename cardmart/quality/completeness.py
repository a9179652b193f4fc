"""Daily volume checks that detect missing or duplicate payment loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.sources.scratch import stage
from cardmart.star.dimensions import dim_date

BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
# Counts of independent events are roughly Poisson, so the standard deviation is about sqrt(count).
# A day is anomalous if it differs from its baseline by more than both this many standard
# deviations and this fraction of the baseline.
DEVIATION_THRESHOLD = 4
MIN_RELATIVE_CHANGE = 0.25


def daily_volume_check(transactions: DataFrame) -> DataFrame:
    """Compare each day's row count with the median for that weekday over the prior eight weeks.

    ``status`` is ``empty`` for a day with no rows, ``low`` or ``high`` if a delivery appears partly
    missing or duplicated, and ``ok`` otherwise. ``usual_count`` is null for the first
    ``MIN_BASELINE_WEEKS`` weeks.
    """
    daily_counts = stage(
        transactions.groupBy("date").agg(F.count("*").alias("row_count"))
    )
    date_spine = dim_date(daily_counts).join(
        daily_counts, F.col("full_date") == F.col("date"), "left"
    )

    row_count = F.col("row_count")
    baseline = F.col("usual_count")
    baseline_window = (
        Window.partitionBy("day_of_week")
        .orderBy("full_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    prior_counts = F.sort_array(F.collect_list(row_count).over(baseline_window))
    median_low, median_high = (
        F.get(prior_counts, F.shiftright(F.size(prior_counts) - n, 1)) for n in (1, 0)
    )
    median = F.when(
        F.size(prior_counts) >= MIN_BASELINE_WEEKS, (median_low + median_high) / 2
    )

    tolerance = F.greatest(
        DEVIATION_THRESHOLD * F.sqrt(baseline + 1), MIN_RELATIVE_CHANGE * baseline
    )
    status = (
        F.when(row_count == 0, "empty")
        .when(row_count < baseline - tolerance, "low")
        .when(row_count > baseline + tolerance, "high")
        .otherwise("ok")
    )
    with_baseline = date_spine.fillna({"row_count": 0}).select(
        "full_date", row_count, median.alias("usual_count")
    )
    return with_baseline.withColumn("status", status)
