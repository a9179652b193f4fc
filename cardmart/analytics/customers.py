"""Customer segmentation, RFM scoring and cohort retention."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.calendar import month_index, month_start
from cardmart.functions.money import TOTAL_TYPE, coalesce_zero, percent, ratio, total
from cardmart.operators.ordering import add_running_columns
from cardmart.operators.quantiles import summarize_with_median
from cardmart.sources.scratch import stage

AGE_BAND_YEARS = 10
MAX_SCORE = 5


def demographic_spend_cube(lifetime_values: DataFrame) -> DataFrame:
    """Build a cube of lifetime spend over age band, employment status and education level.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up column. It distinguishes subtotal
    rows from nulls in the data.
    """
    dimensions = ["age_band", "employment_status", "education_level"]
    age = F.col("current_age")
    spend = F.col("lifetime_spend")
    count = F.col("count")
    with_age_band = lifetime_values.withColumn(
        "age_band", age - F.pmod(age, F.lit(AGE_BAND_YEARS))
    )
    grouping_sets = [
        [
            "lifetime_spend",
            *(dim for bit, dim in enumerate(dimensions) if mask >> bit & 1),
        ]
        for mask in range(2 ** len(dimensions))
    ]
    histogram = with_age_band.groupingSets(
        grouping_sets, "lifetime_spend", *dimensions
    ).agg(F.grouping_id().cast("int").alias("rolled_up"), F.count("*").alias("count"))
    total_spend = total((spend * count).cast(TOTAL_TYPE))
    return summarize_with_median(
        histogram,
        ["rolled_up", *dimensions],
        "lifetime_spend",
        F.sum(count).alias("customer_count"),
        total_spend.alias("total_spend"),
        ratio(total_spend, F.sum(F.when(spend.isNotNull(), count))).alias("avg_spend"),
    ).withColumnRenamed("median", "median_spend")


def customer_rfm(lifetime_values: DataFrame, as_of: dt.date) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers below."""
    customers = stage(
        lifetime_values.select(
            "customer_id",
            F.datediff(F.lit(as_of), "last_transaction_date").alias("recency_days"),
            F.col("total_transactions").alias("frequency"),
            coalesce_zero("lifetime_spend").alias("monetary"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    values = customers.unpivot(
        [], [v.alias(name) for name, v in metrics.items()], "name", "merit"
    )
    histogram = values.groupBy("name", "merit").count()
    cumulative = add_running_columns(
        histogram, ["name"], ["merit"], sums={"upto": F.col("count")}
    )

    # Score against four quintile thresholds to avoid joining the ranks back to the customers.
    num_below = F.col("upto") - F.col("count")
    num_customers = customers.count()
    threshold_exprs = [
        F.min(F.when(num_below * MAX_SCORE >= num_customers * quintile, F.col("merit")))
        for quintile in range(1, MAX_SCORE)
    ]
    thresholds = dict(
        cumulative.groupBy("name")
        .agg(F.array_compact(F.array(*threshold_exprs)))
        .collect()
    )
    return customers.withColumns(
        {
            name: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(name, ())
                ),
                F.lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    purchases = payments.dropna(subset=["client_id", "ts"]).filter(F.col("amount") > 0)
    # Aggregate first so the window has one row per customer and month, whatever the purchase count.
    activity = stage(
        purchases.groupBy("client_id", month_start(F.col("ts")).alias("month"))
        .agg(total("amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), total("spend").alias("spend"))
    )
    last_month = activity.agg(F.max(month_index(F.col("month")))).scalar()
    cohorts = activity.filter(F.col("month") == F.col("cohort_month")).select(
        "cohort_month",
        F.col("active_customers").alias("cohort_size"),
        (last_month - month_index(F.col("cohort_month"))).alias("age"),
    )
    month_spine = cohorts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), "age"))
    )
    return (
        month_spine.withColumn("month", F.add_months("cohort_month", "months_since"))
        .join(activity, ["cohort_month", "month"], "left")
        .fillna({"active_customers": 0})
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            coalesce_zero("spend").alias("spend"),
            percent(F.col("active_customers"), F.col("cohort_size")).alias(
                "retention_pct"
            ),
        )
    )
