"""Revenue, channel and product reports over the order-line fact, and the
per-customer pivots over staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import pricing as P
from ordermart.operators.filters import filter_placed_orders, filter_successful_payments
from ordermart.operators.joins import join_categories, join_inventory
from ordermart.operators.ranking import rank_within_group


def _is_success():
    return F.col("payment_status") == F.lit("success")


def _is_failed():
    return F.col("payment_status") == F.lit("failed")


MONTH_KEYS = ["order_year", "order_month"]
DAY_CHANNEL = ["order_date", "channel"]

# Categories with a revenue column in the category pivot, and their column names.
PIVOT_CATEGORIES = [("Electronics", "electronics_revenue"), ("Apparel", "apparel_revenue"),
                    ("Home Goods", "home_goods_revenue")]
# Channels with a revenue column in the channel pivot.
PIVOT_CHANNELS = ["mobile_app", "web", "partner_api"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"order_year": F.year("order_date"),
                           "order_month": F.month("order_date")})


def successful_lines_by_month(fact: DataFrame) -> DataFrame:
    return _with_month(filter_successful_payments(fact))


def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue of successful lines per month and category."""
    return (successful_lines_by_month(fact)
            .groupBy(*MONTH_KEYS, "category")
            .agg(P.money_sum("net_amount").alias("net_revenue")))


def monthly_channel_orders(fact: DataFrame) -> DataFrame:
    """Distinct successfully paid orders per month and channel."""
    return (successful_lines_by_month(fact)
            .groupBy(*MONTH_KEYS, "channel")
            .agg(F.count_distinct("order_id").alias("orders")))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly KPIs over successful lines with the month's top category (by
    net revenue) and top channel (by distinct orders).

    One pass: a grouping-sets aggregate yields, per month, the month row and
    one row per category and per channel; a second aggregate per month reads
    the KPIs from the month row and picks each leader with ``min`` over a
    struct ordered greatest measure first (NULL last), then smallest label
    (NULL last).  The fact is read once, no group is collected and the
    NULL-date month gets no leaders.
    """
    lines = successful_lines_by_month(fact)
    dec = P.SUM_DECIMAL
    sets = lines.groupingSets(
        [MONTH_KEYS, [*MONTH_KEYS, "category"], [*MONTH_KEYS, "channel"]],
        *MONTH_KEYS, "category", "channel",
    ).agg(
        F.grouping_id().alias("__gid"),
        F.count_distinct("order_id").alias("__orders"),
        F.sum("gross_amount").alias("__gross"),
        F.sum(F.col("net_amount").try_cast(dec)).alias("__net"),
        F.sum((F.col("gross_amount") - F.col("net_amount")).try_cast(dec)).alias("__discount"),
        F.avg("discount_pct").alias("__avg_discount"),
    )
    # grouping_id bits: category 2, channel 1 (set when the column is rolled up).
    month_row = F.col("__gid") == 3
    category_row = F.col("__gid") == 1
    channel_row = F.col("__gid") == 2

    def on_month(col: str):
        return F.max(F.when(month_row, F.col(col)))

    top_category = F.min(F.when(category_row, F.struct(
        F.col("__net").isNull(), -F.col("__net"), F.col("category").isNull(), F.col("category"))))
    top_channel = F.min(F.when(channel_row, F.struct(
        -F.col("__orders"), F.col("channel").isNull(), F.col("channel"))))
    out = sets.groupBy(*MONTH_KEYS).agg(
        on_month("__orders").alias("total_orders"),
        on_month("__gross").alias("total_gross_revenue"),
        on_month("__net").cast("double").alias("total_net_revenue"),
        on_month("__discount").cast("double").alias("total_discount_given"),
        on_month("__avg_discount").alias("avg_discount_pct"),
        top_category.alias("__top_category"),
        top_channel.alias("__top_channel"),
    )
    dated = F.col("order_year").isNotNull()
    return out.select(
        *MONTH_KEYS, "total_orders", "total_gross_revenue", "total_net_revenue",
        "total_discount_given", "avg_discount_pct",
        F.when(dated, F.col("__top_category.category")).alias("top_category"),
        F.when(dated, F.col("__top_channel.channel")).alias("top_channel"))


def monthly_sales_tax(staged_lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Net revenue and sales tax of successfully paid orders per month, country
    and currency.  Amounts are before tax; countries without a rate keep their
    rows with a NULL tax."""
    lines = successful_lines_by_month(filter_placed_orders(staged_lines))
    sums = lines.groupBy(*MONTH_KEYS, "country_code", "currency_code").agg(
        F.count_distinct("order_id").alias("total_orders"),
        P.money_sum("net_amount").alias("total_net_revenue"))
    rates = countries.select(F.col("country_code").alias("__cc"), "tax_rate_pct")
    tax = F.col("total_net_revenue") * F.col("tax_rate_pct") / F.lit(100)
    return (sums.join(rates, F.col("country_code") == F.col("__cc"), "left").drop("__cc")
            .withColumn("tax_amount", tax))


def payment_method_counts(fact: DataFrame) -> DataFrame:
    """Lines (not orders) of any payment status per day, channel and method."""
    return fact.groupBy(*DAY_CHANNEL, "payment_method").agg(F.count(F.lit(1)).alias("line_count"))


CHANNEL_METRICS = ["total_orders", "successful_orders", "cancelled_orders",
                   "total_gross_revenue", "__net"]


def channel_performance(fact: DataFrame, ties: str = "all") -> DataFrame:
    """Daily order counts, success rate, revenue and most used payment method
    per channel.  ``cancelled_orders`` counts failed payments.

    With ``ties="all"`` every tied method gets its own row, repeating the
    metrics, and a group without a date or channel has one row and no method;
    ``ties="first"`` keeps one row per day and channel, the smallest tied
    method with NULL last.

    One pass over the fact: a grouping-sets aggregate reduces lines to one row
    per order and one per payment method of each day and channel; a second
    aggregate turns the order rows into one summary row (plain counts, no
    distinct expansion) next to the method rows; a window over those few rows
    per day and channel attaches the metrics to the leading method rows.
    """
    if ties not in ("all", "first"):
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    ok, failed = _is_success(), _is_failed()
    sets = fact.groupingSets(
        [[*DAY_CHANNEL, "order_id"], [*DAY_CHANNEL, "payment_method"]],
        *DAY_CHANNEL, "order_id", "payment_method",
    ).agg(
        F.grouping_id().alias("__gid"),
        F.max(ok).alias("__ok"),
        F.max(failed).alias("__failed"),
        P.sum_where(ok, "gross_amount").alias("__gross"),
        F.sum(F.when(ok, F.col("net_amount").try_cast(P.SUM_DECIMAL)).otherwise(F.lit(0)))
        .alias("__net"),
        F.count(F.lit(1)).alias("__lines"),
    )
    # grouping_id bits: order_id 2, payment_method 1 (set when rolled up).
    order_row = F.col("__gid") == 1
    method_row = F.col("__gid") == 2
    counted = order_row & F.col("order_id").isNotNull()
    per_day = sets.groupBy(
        *DAY_CHANNEL, method_row.alias("__is_method"),
        F.when(method_row, F.col("payment_method")).alias("__method"),
    ).agg(
        F.count_if(counted).alias("total_orders"),
        F.count_if(counted & F.col("__ok")).alias("successful_orders"),
        F.count_if(counted & F.col("__failed")).alias("cancelled_orders"),
        F.sum(F.when(order_row, F.col("__gross"))).alias("total_gross_revenue"),
        F.sum(F.when(order_row, F.col("__net"))).alias("__net"),
        F.max(F.when(method_row, F.col("__lines"))).alias("__lines"),
    )
    day = Window.partitionBy(*DAY_CHANNEL)
    summary = ~F.col("__is_method")
    filled = per_day.select(
        *DAY_CHANNEL, "__is_method", "__method", "__lines",
        *[F.max(F.when(summary, F.col(c))).over(day).alias(c) for c in CHANNEL_METRICS],
        F.max("__lines").over(day).alias("__top"),
    ).where(F.col("__is_method"))
    order = day.orderBy(F.col("__lines").desc(), F.col("__method").asc_nulls_last())
    first = F.col("__rn") == 1
    leaders = filled.withColumn("__rn", F.row_number().over(order))
    if ties == "all":
        complete = F.col("order_date").isNotNull() & F.col("channel").isNotNull()
        leaders = (leaders.where(first | (complete & (F.col("__lines") == F.col("__top"))))
                   .withColumn("__method", F.when(complete, F.col("__method"))))
    else:
        leaders = leaders.where(first)
    net = F.col("__net").cast("double")
    return leaders.select(
        *DAY_CHANNEL, "total_orders", "successful_orders", "cancelled_orders",
        P.safe_ratio("successful_orders", "total_orders", 100).alias("success_rate_pct"),
        F.col("total_gross_revenue").cast("decimal(33,2)").alias("total_gross_revenue"),
        net.alias("total_net_revenue"),
        P.safe_ratio(net, "successful_orders").alias("avg_order_value"),
        F.col("__method").alias("most_used_payment_method"))


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and rank within category per ordered product, with stock."""
    metrics = fact.groupBy("product_id").agg(
        *[F.max(c).alias(c) for c in ("product_name", "category", "sub_category", "brand",
                                      "margin_pct", "is_low_stock")],
        P.sum_where(_is_success(), "quantity").cast("bigint").alias("total_units_sold"),
        P.money_sum_where(_is_success(), "net_amount").alias("total_net_revenue"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )
    ranked = rank_within_group(metrics, ["category"], "total_net_revenue", "revenue_rank")
    return join_inventory(ranked, products).select(
        "product_id", "product_name", "category", "sub_category", "brand", "margin_pct",
        "is_low_stock", "total_units_sold", "total_net_revenue", "avg_discount_pct",
        "revenue_rank", "qty_on_hand", "reorder_level", "warehouse_code")


def pivot_revenue(lines: DataFrame, key: str, column: str,
                  values: list[tuple[str, str]]) -> DataFrame:
    """One net-revenue column per listed value of ``column``.  Other lines add
    0, so a key always has a row; a column is NULL only when every line of
    the key has that value and a NULL amount."""
    return lines.groupBy(key).agg(*[
        P.money_sum_where(F.col(column) == F.lit(v), "net_amount").alias(name)
        for v, name in values])


def category_revenue_pivot(staged_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per customer in the three main categories, over staged
    lines of every event type whose product is in the catalogue."""
    return pivot_revenue(join_categories(staged_lines, products), "customer_id", "category",
                         PIVOT_CATEGORIES)


def channel_revenue_pivot(staged_lines: DataFrame) -> DataFrame:
    """Net revenue per customer in the three digital channels, over all staged lines."""
    return pivot_revenue(staged_lines, "customer_id", "channel",
                         [(c, c) for c in PIVOT_CHANNELS])


# Relative error target of the approximate distinct counts (HyperLogLog++).
APPROX_RSD = 0.01


def approx_monthly_orders(fact: DataFrame) -> DataFrame:
    """Approximate distinct successfully paid orders per month."""
    return (successful_lines_by_month(fact).groupBy(*MONTH_KEYS)
            .agg(F.approx_count_distinct("order_id", APPROX_RSD).alias("approx_orders")))


def approx_daily_channel_orders(fact: DataFrame) -> DataFrame:
    """Approximate distinct orders and successful orders per day and channel."""
    return fact.groupBy(*DAY_CHANNEL).agg(
        F.approx_count_distinct("order_id", APPROX_RSD).alias("approx_orders"),
        F.approx_count_distinct(F.when(_is_success(), F.col("order_id")), APPROX_RSD)
        .alias("approx_successful_orders"))


def revenue_reconciliation(fact: DataFrame, monthly: DataFrame, channel: DataFrame,
                           product: DataFrame, customer: DataFrame,
                           tolerance: float = 1e-6) -> DataFrame:
    """Total successful net revenue per report and whether it matches the fact."""
    parts = [
        filter_successful_payments(fact).agg(P.money_sum("net_amount").alias("t"))
        .select(F.lit("fact").alias("report"), "t"),
        monthly.agg(P.money_sum("total_net_revenue").alias("t")).select(F.lit("monthly"), "t"),
        channel.agg(P.money_sum("total_net_revenue").alias("t")).select(F.lit("channel"), "t"),
        product.agg(P.money_sum("total_net_revenue").alias("t")).select(F.lit("product"), "t"),
        customer.agg(P.money_sum("total_net_revenue").alias("t")).select(F.lit("customer"), "t"),
    ]
    totals = parts[0]
    for p in parts[1:]:
        totals = totals.unionByName(p.toDF("report", "t"))
    totals = totals.select("report", F.coalesce("t", F.lit(0.0)).alias("total_net_revenue"),
                           F.lit(1).alias("__one"))
    # One row holding the fact total, joined on a constant key to the five rows.
    fact_total = totals.where(F.col("report") == "fact").select(
        "__one", F.col("total_net_revenue").alias("__f"))
    diff = F.abs(F.col("total_net_revenue") - F.col("__f"))
    scale = F.greatest(F.abs(F.col("__f")), F.lit(1e-12))
    return totals.join(F.broadcast(fact_total), "__one").select(
        "report", "total_net_revenue",
        ((diff <= F.lit(tolerance) * scale) | (diff == 0)).alias("matches_fact"))
