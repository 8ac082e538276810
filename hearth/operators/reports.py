"""Operational reports over the orders, enriched items, status and delivery tables.

Reports take an explicit ``as_of`` instant instead of reading the clock, so
a report can be replayed for any past moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.time import age_seconds, instant, minus_interval
from hearth.operators.orders import recent_filter
from hearth.operators.ranks import order_statistics, ordered_positions
from hearth.operators.statuses import FINISHED, lifecycle_rank
from hearth.sources.feeds import arrival_order, latest_by

DWELL_PERCENTS = [50, 75, 90, 99]


def total_orders(orders: DataFrame, as_of, retained: str = "1 day") -> DataFrame:
    """Orders inside the retained period before ``as_of``."""
    return recent_filter(orders, as_of, retained).agg(F.count(F.lit(1)).alias("totalOrders"))


def period_overview(orders: DataFrame, as_of, period: str = "1 minute", retained: str = "1 day") -> DataFrame:
    """Count and revenue of the current and the previous period, in one pass.

    Current is ``ts > as_of - period``, previous ``as_of - 2 period < ts <=
    as_of - period``; only orders before ``as_of`` count.  The outer time
    filter reaches the scan; the retained count shares the same pass.
    """
    t = instant(as_of)
    start_cur = minus_interval(t, period)
    start_prev = minus_interval(start_cur, period)
    seen = recent_filter(orders, t, retained)
    cur = F.col("ts") > start_cur
    prev = (F.col("ts") > start_prev) & (F.col("ts") <= start_cur)
    return seen.agg(
        F.count_if(cur).alias("events1Min"),
        F.count_if(prev).alias("events1Min2Min"),
        F.coalesce(F.sum(F.when(cur, F.col("price"))), F.lit(0.0)).alias("total1Min"),
        F.coalesce(F.sum(F.when(prev, F.col("price"))), F.lit(0.0)).alias("total1Min2Min"),
        F.count(F.lit(1)).alias("totalOrders"),
    )


def period_deltas(overview: DataFrame) -> DataFrame:
    """KPI tiles: values now and before, average order value, and differences."""
    avg = F.coalesce(F.try_divide(F.col("revenue"), F.col("orders")), F.lit(0.0))
    prev_avg = F.coalesce(F.try_divide(F.col("prevRevenue"), F.col("prevOrders")), F.lit(0.0))
    base = overview.select(
        F.col("events1Min").alias("orders"), F.col("events1Min2Min").alias("prevOrders"),
        F.col("total1Min").alias("revenue"), F.col("total1Min2Min").alias("prevRevenue"))
    return base.select(
        "orders", "prevOrders", "revenue", "prevRevenue",
        avg.alias("avgOrderValue"), prev_avg.alias("prevAvgOrderValue"),
        (F.col("orders") - F.col("prevOrders")).alias("ordersDelta"),
        (F.col("revenue") - F.col("prevRevenue")).alias("revenueDelta"),
        (avg - prev_avg).alias("avgDelta"))


def per_minute(orders: DataFrame) -> DataFrame:
    """Order count, revenue and average order value per UTC minute."""
    g = (orders.where(F.col("ts").isNotNull())
         .groupBy(F.date_trunc("minute", F.col("ts")).alias("minute"))
         .agg(F.count(F.lit(1)).alias("orders"),
              F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")))
    return g.withColumn("avgOrderValue", F.try_divide(F.col("revenue"), F.col("orders")))


def minute_series(orders: DataFrame, as_of, period: str = "1 hour", limit: int = 60) -> DataFrame:
    """The newest ``limit`` minutes with orders in the period before ``as_of``."""
    return per_minute(recent_filter(orders, as_of, period)).orderBy(F.col("minute").desc()).limit(limit)


def _ranked_top(df: DataFrame, order, k: int | None, sort_keys=None) -> DataFrame:
    """Rows numbered 1.. in ``order``; the first ``k`` only, or all when ``k`` is None.

    A top-k keeps ``k`` rows per task before one small final sort.  Without
    a limit the rows are numbered by a distributed range sort on
    ``sort_keys`` (ascending expressions giving the same order), never in
    a single task.
    """
    if k is not None:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    keys = {f"_k{i}": c for i, c in enumerate(sort_keys)}
    positioned = ordered_positions(df.withColumns(keys), [], list(keys))
    return positioned.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos", *keys)


def popular(items: DataFrame, keys: list[str], as_of, period: str = "1 minute", k: int | None = 5,
            approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Groups of enriched lines ranked by line count, with distinct orders and quantity."""
    recent = recent_filter(items, as_of, period)
    orders = (F.approx_count_distinct("orderId", rsd) if approximate else F.count_distinct("orderId"))
    g = recent.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        orders.alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"))
    g = g.withColumn("quantityPerOrder", F.try_divide(F.col("quantity").cast("double"), F.col("orders")))
    order = [F.col("lines").desc()] + [F.col(c).asc_nulls_first() for c in keys]
    ranked = _ranked_top(g, order, k, [-F.col("lines")] + [F.col(c) for c in keys])
    return ranked.select("rank", *keys, "lines", "orders", "quantity", "quantityPerOrder")


def popular_items(items: DataFrame, as_of, period: str = "1 minute", k: int | None = 5) -> DataFrame:
    return popular(items, ["name", "image"], as_of, period, k)


def popular_categories(items: DataFrame, as_of, period: str = "1 minute", k: int | None = 5) -> DataFrame:
    return popular(items, ["category"], as_of, period, k)


def dwell_stats(current: DataFrame, as_of, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Distribution of seconds spent in each current kitchen status.

    Percentiles are the values at zero-based index ``floor(n * P / 100)`` of
    the ascending ages.  The exact form ranks ages with a distributed sort;
    the approximate form uses a bounded-memory quantile sketch.
    """
    kitchen = current.where(~F.col("status").isin(*FINISHED) & F.col("status").isNotNull())
    aged = kitchen.select("status", age_seconds(F.col("ts"), instant(as_of)).alias("age"))
    basic = aged.groupBy("status").agg(F.min("age").alias("min"), F.avg("age").alias("avg"),
                                       F.max("age").alias("max"))
    if approximate:
        # Spark's sketch returns the element at zero-based rank ceil(n*p) - 1;
        # a tiny upward nudge turns that into floor(n*p) for every n below 1e10.
        probs = [p / 100 + 1e-12 for p in DWELL_PERCENTS]
        pct = aged.groupBy("status").agg(F.percentile_approx("age", probs, accuracy).alias("q"))
        pct = pct.select("status", *[F.col("q")[i].alias(f"percentile{p}") for i, p in enumerate(DWELL_PERCENTS)])
    else:
        pct = order_statistics(aged, "status", "age", DWELL_PERCENTS)
    out = basic.join(pct, "status")
    return out.select("status", lifecycle_rank(F.col("status")).alias("lifecycle_rank"), "min",
                      "percentile50", "avg", "percentile75", "percentile90", "percentile99", "max")


def user_orders(current: DataFrame, limit: int = 50) -> DataFrame:
    """Each diner's most recently updated orders.

    ``row_number() <= limit`` lets Spark insert a partial group limit before
    the shuffle, so a diner with very many orders sends at most ``limit``
    rows per map task.
    """
    w = Window.partitionBy("userId").orderBy(F.col("ts").desc(), F.col("id").asc())
    ranked = (current.where(F.col("userId").isNotNull())
              .select("userId", "id", "price", "ts", F.row_number().over(w).alias("rank")))
    return (ranked.where(F.col("rank") <= limit)
            .select("userId", F.col("rank").cast("int").alias("rank"), "id", "price", "ts"))


def recent_users(orders: DataFrame, as_of, limit: int = 50) -> DataFrame:
    """The diners behind the newest orders before ``as_of``, repeats kept."""
    seen = orders.where(F.col("ts") < instant(as_of))
    order = [F.col("ts").desc(), F.col("id").asc()]
    ranked = _ranked_top(seen.select("id", "userId", "ts"), order, limit, [-F.unix_micros(F.col("ts")), F.col("id")])
    return ranked.select("rank", "id", "userId")


def stuck_orders(current: DataFrame, as_of, status: str = "BEING_COOKED", min_ms: int = 60000,
                 limit: int | None = 10) -> DataFrame:
    """Orders whose current status is ``status`` and older than ``min_ms``, oldest first."""
    t = instant(as_of)
    cutoff = F.timestamp_millis(F.unix_millis(t) - F.lit(int(min_ms)))
    stuck = current.where((F.col("status") == F.lit(status)) & (F.col("ts") < cutoff))
    order = [F.col("ts").asc(), F.col("id").asc()]
    ranked = _ranked_top(stuck.select("id", "price", "ts"), order, limit, [F.col("ts"), F.col("id")])
    return ranked.select("rank", "id", "price", "ts", age_seconds(F.col("ts"), t).alias("timeInStatus"))


def stuck_causes(current: DataFrame, issues: DataFrame, as_of, min_ms: int = 60000) -> DataFrame:
    """Orders held up in the kitchen for longer than ``min_ms``, counted by
    status and by the cause staff last reported since that status began."""
    t = instant(as_of)
    stuck = (current.where(~F.col("status").isin(*FINISHED) & (F.unix_millis(t) - F.unix_millis("ts") > min_ms))
             .select("id", "status", F.col("ts").alias("since")))
    told = issues.where(F.col("ts") < t).join(stuck.select("id", "since"), "id").where("ts >= since")
    causes = latest_by(told, ["id"], [F.col("ts"), *arrival_order()], ["cause"])
    age = age_seconds(F.col("since"), t)
    return (stuck.join(causes, "id", "left").groupBy("status", "cause")
            .agg(F.count("*").alias("orders"), F.avg(age).alias("avgSeconds"), F.max(age).alias("maxSeconds")))


def bought_together(lines: DataFrame) -> DataFrame:
    """How often two products share an order, against chance (``lift``).

    Orders with the same set of products are counted together before their
    pairs are formed, so the pairs grow with the distinct baskets and the
    menu, not with the orders.
    """
    baskets = (lines.groupBy("orderId").agg(F.array_sort(F.collect_set("productId")).alias("products"))
               .groupBy("products").agg(F.count("*").alias("n")))
    total = baskets.agg(F.sum("n")).scalar()
    single = baskets.select("n", F.explode("products").alias("product")).groupBy("product").agg(F.sum("n").alias("n"))
    firsts = baskets.select("n", "products", F.posexplode("products").alias("place", "productA"))
    pairs = (firsts.select("n", "productA", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("productB"))
             .groupBy("productA", "productB").agg(F.sum("n").alias("orders")))
    return (pairs.join(single.select(F.col("product").alias("productA"), F.col("n").alias("ordersA")), "productA")
            .join(single.select(F.col("product").alias("productB"), F.col("n").alias("ordersB")), "productB")
            .select("productA", "productB", "orders", "ordersA", "ordersB",
                    (F.col("orders").cast("double") * total / (F.col("ordersA").cast("double") * F.col("ordersB"))).alias("lift")))


def oldest_first(df: DataFrame, cols: list[str], limit: int | None = 10) -> DataFrame:
    order = [F.col("ts").asc(), F.col("id").asc()]
    ranked = _ranked_top(df.select(*cols), order, limit, [F.col("ts"), F.col("id")])
    return ranked.select("rank", *cols)


def stage_durations(history: DataFrame) -> DataFrame:
    """Seconds between consecutive statuses of an order, summarised per step.

    Each order's distinct (ts, status) rows are ordered by time (then
    status); every row with a successor gives one transition.  The window
    is partitioned by order, so it holds one order's few statuses.
    """
    rows = history.select("id", "ts", "status").distinct()
    w = Window.partitionBy("id").orderBy("ts", "status")
    steps = rows.select(F.col("status").alias("from_status"), F.lead("status").over(w).alias("to_status"),
                        ((F.unix_millis(F.lead("ts").over(w)) - F.unix_millis("ts")) / F.lit(1000.0)).alias("seconds"))
    return (steps.where(F.col("to_status").isNotNull())
            .groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.min("seconds").alias("min_seconds"),
                 F.avg("seconds").alias("avg_seconds"), F.max("seconds").alias("max_seconds")))
