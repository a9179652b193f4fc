"""Revenue rollups, time series and year-over-year analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.calendar import month_start, months_spanned
from cardmart.functions.money import coalesce_zero, total_or_zero
from cardmart.marts.measures import summarize
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import stage
from cardmart.star.dimensions import get_date_bounds

PERIODS = ("year", "quarter", "month")
ALL_CHANNELS = "All"
DAYS_IN_52_WEEKS = 364
REVENUE_BRIDGE_COMPONENTS = (
    "from_new_customers",
    "from_lost_customers",
    "from_retained_customers",
    "without_customer",
)


def finance_rollup(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up revenue and distinct known customers per channel by month, quarter, year and total.

    A customer is counted only in their first active month of each period. This makes the distinct
    count additive like the other measures, so all levels roll up from one small monthly table.
    """
    measures = [
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("refund_count").alias("refund_count"),
        total_or_zero("gross_revenue").alias("gross_revenue"),
        total_or_zero("net_revenue").alias("net_revenue"),
    ]
    current_month = F.col("month_start")
    previous_month = F.col("previous_month")
    first_month_flags = {"total": previous_month.isNull()} | {
        period: previous_month.isNull()
        | (previous_month < F.trunc(current_month, period))
        for period in PERIODS
    }
    first_month_counts = (
        F.count(F.when(is_first, F.col("customer_id"))).alias(f"first_in_{level}")
        for level, is_first in first_month_flags.items()
    )
    monthly = (
        _build_customer_monthly_activity(facts, customers)
        .groupBy(
            "channel", *(F.date_part(F.lit(p), current_month).alias(p) for p in PERIODS)
        )
        .agg(*measures, *first_month_counts)
    )

    grouping_sets = [["channel", *PERIODS[:depth]] for depth in range(len(PERIODS) + 1)]
    rolled_up = monthly.groupingSets(grouping_sets, "channel", *PERIODS).agg(
        F.struct(*measures).alias("measures"),
        F.array(*(F.sum(f"first_in_{level}") for level in first_month_flags)).alias(
            "customers"
        ),
    )
    depth = F.array_size(F.array_compact(F.array(*PERIODS)))
    return rolled_up.select(
        F.get(F.lit(list(first_month_flags)), depth).alias("level"),
        *PERIODS,
        "channel",
        "measures.*",
        F.get("customers", depth).alias("active_customers"),
    )


def _build_customer_monthly_activity(
    facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarise each client's monthly activity per channel and add ``previous_month``.

    Every row is repeated under the ``All`` channel. ``customer_id`` is null for clients that are
    missing from the customer dimension.
    """
    summary = summarize(
        facts.filter(F.col("date").isNotNull()),
        "client_id",
        month_start(F.col("date")).alias("month_start"),
        "use_chip",
    )
    customer_ids = customers.select(
        F.col("customer_id").alias("client_id"), "customer_id"
    )
    # The join and the window share one partitioning. The number of months bounds a client's rows.
    monthly = lookup_join(
        summary.repartition("client_id"), customer_ids, "client_id", "left"
    )
    window = Window.partitionBy("client_id", "channel").orderBy("month_start")
    exploded = monthly.withColumn(
        "channel", F.explode(F.array("use_chip", F.lit(ALL_CHANNELS)))
    )
    return exploded.withColumn("previous_month", F.lag("month_start").over(window))


def build_category_time_series(
    facts: DataFrame, categories: DataFrame, unit: str
) -> DataFrame:
    """Build a net revenue series by ``day`` or ``month`` for each used code in ``categories``.

    ``date`` is the first day of the period. Periods without facts are filled with zeros.
    """
    period = F.col("date") if unit == "day" else F.trunc("date", unit).alias("date")
    dated_facts = facts.filter(F.col("date").isNotNull())
    summary = summarize(dated_facts, F.col("mcc").alias("mcc_code"), period)
    period_totals = stage(
        summary.select("mcc_code", "date", "total_transactions", "net_revenue")
    )

    date_range = F.sequence if unit == "day" else months_spanned
    dates = (
        get_date_bounds(period_totals)
        .select(date_range(F.col("first_date"), F.col("last_date")))
        .scalar()
    )
    date_spine = categories.join(period_totals, "mcc_code", "left_semi").withColumn(
        "dates", dates
    )
    return (
        date_spine.select("mcc_code", F.explode("dates").alias("date"))
        .join(period_totals, ["mcc_code", "date"], "left")
        .fillna({"total_transactions": 0})
        .withColumn("net_revenue", coalesce_zero("net_revenue"))
    )


def daily_revenue_trend(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per category with rolling, year-to-date and year-ago revenue.

    Each window partition has one row per day, so its size depends on the date range rather than
    the number of facts.
    """
    daily_window = Window.partitionBy("mcc_code").orderBy("date")
    ytd_window = Window.partitionBy("mcc_code", F.year("date")).orderBy("date")

    def rolling_net_revenue(num_days: int) -> Column:
        return coalesce_zero(
            F.sum("net_revenue").over(daily_window.rowsBetween(1 - num_days, 0))
        )

    return build_category_time_series(facts, categories, "day").select(
        "mcc_code",
        F.col("date").alias("full_date"),
        "total_transactions",
        "net_revenue",
        rolling_net_revenue(7).alias("net_7_days"),
        rolling_net_revenue(28).alias("net_28_days"),
        coalesce_zero(F.sum("net_revenue").over(ytd_window)).alias("net_year_to_date"),
        F.lag("net_revenue", DAYS_IN_52_WEEKS).over(daily_window).alias("net_year_ago"),
    )


def revenue_bridge(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in net revenue for each category in ``categories``.

    The change is attributed to the category's new, lost and retained customers, and to facts
    without a customer. The four components reconcile ``prior_year_revenue`` exactly to
    ``net_revenue``. The first year is omitted.
    """
    dated_facts = facts.filter(F.col("date").isNotNull())
    yearly = stage(
        dated_facts.groupBy(
            F.col("mcc").alias("mcc_code"), "client_id", F.year("date").alias("year")
        ).agg(total_or_zero("amount").alias("now"))
    )
    prior_yearly = yearly.withColumn("year", F.col("year") + 1).withColumnRenamed(
        "now", "before"
    )
    first_year, last_year = (
        yearly.agg(agg_fn("year")).scalar() for agg_fn in (F.min, F.max)
    )

    current_revenue = F.col("now")
    prior_revenue = F.col("before")
    component = (
        F.when(F.isnull("client_id"), "without_customer")
        .when(prior_revenue.isNull(), "from_new_customers")
        .when(current_revenue.isNull(), "from_lost_customers")
        .otherwise("from_retained_customers")
    )
    change = coalesce_zero(
        coalesce_zero(current_revenue) - coalesce_zero(prior_revenue)
    )
    return (
        yearly.join(prior_yearly, ["mcc_code", "client_id", "year"], "full")
        .filter((F.col("year") > first_year) & (F.col("year") <= last_year))
        .groupBy("mcc_code", "year")
        .agg(
            total_or_zero(prior_revenue).alias("prior_year_revenue"),
            *(
                total_or_zero(F.when(component == name, change)).alias(name)
                for name in REVENUE_BRIDGE_COMPONENTS
            ),
            total_or_zero(current_revenue).alias("net_revenue"),
        )
        .join(categories, "mcc_code", "left_semi")
    )
