"""Analytics over the star schema: customer behaviour, trends, segments,
rankings and shares.

Reports take the sales fact, optionally carrying dimension attributes (see
``gold.fct_sales_enriched``), and aggregate it. Aggregations run partial
aggregates before every shuffle, so a customer or product holding a large
share of the lines costs one row per task. Windows run only over
aggregated rows (months, years, categories) or with a rank limit that
Spark applies before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rules import norm
from strata.operators.materialize import materialize
from strata.operators.ordering import number_rows, row_count_groups, running_max_before
from strata.session import DEFAULT_AS_OF


def _sum0(c: str) -> F.Column:
    """Sum ignoring nulls, 0 when there is nothing to add (as bigint)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def current_products_by_category_line(products_dim: DataFrame) -> DataFrame:
    """Current products and their total cost per (category, product line)."""
    return products_dim.groupBy("category", "product_line").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("cost").cast("long").alias("total_cost"))


def sales_by_country_category_year(fact: DataFrame) -> DataFrame:
    """Sales, lines and orders by customer country, category and order year.

    ``fact`` carries ``country`` and ``category``.
    """
    return (fact.groupBy("country", "category", F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("order_number").alias("order_count")))


def customer_behavior(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: orders, sales, quantity, first and last order, recency."""
    return (fact.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(F.count_distinct("order_number").alias("order_count"),
                 F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
            .withColumn("days_since_last", F.datediff(F.lit(as_of), F.col("last_order_date"))))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and the change from the previous
    month that had rows. The window runs over one row per month."""
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(_sum0("sales_amount").alias("total_sales")))
    by_month = Window.orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly
            .withColumn("running_total", F.sum("total_sales").over(running).cast("long"))
            .withColumn("previous_sales", F.lag("total_sales").over(by_month))
            .withColumn("change", F.col("total_sales") - F.col("previous_sales")))


def _spend_band(sales: str) -> F.Column:
    return F.when(F.col(sales) >= 5000, "high").when(F.col(sales) >= 1000, "mid").otherwise("low")


def customer_segments(behavior: DataFrame) -> DataFrame:
    """Customers and sales by spend band and recency band."""
    spend = _spend_band("total_sales")
    recency = (F.when(F.col("days_since_last") <= 730, "active")
               .when(F.col("days_since_last") <= 1460, "lapsing").otherwise("lost"))
    return (behavior.groupBy(spend.alias("spend_band"), recency.alias("recency_band"))
            .agg(F.count(F.lit(1)).alias("customers"), _sum0("total_sales").alias("total_sales")))


def customer_segment_moves(fact: DataFrame) -> DataFrame:
    """Customers by the spend band of one calendar year and that of the next, with the change in their sales.

    A customer without rows in a year has no band in it: new and returning customers come from null, lost ones go
    to null. Each customer's year is counted twice, as the year itself and as the year before the next one, so that both
    meet in an aggregate, without a join of the sales with themselves.
    """
    yearly = materialize(fact.where("customer_key is not null and order_date is not null")
                         .groupBy("customer_key", F.year("order_date").alias("year")).agg(_sum0("sales_amount").alias("sales")), "customer-years")
    band, none = _spend_band("sales"), F.lit(None).cast("string")
    ends = F.array(F.struct(F.col("year").alias("order_year"), none.alias("came_from"), band.alias("went_to"), F.col("sales").alias("change")),
                   F.struct((F.col("year") + 1).alias("order_year"), band.alias("came_from"), none.alias("went_to"), (-F.col("sales")).alias("change")))
    moves = (yearly.select("customer_key", F.inline(ends)).groupBy("customer_key", "order_year")
             .agg(F.max("came_from").alias("from_segment"), F.max("went_to").alias("to_segment"), F.sum("change").alias("change")))
    years = yearly.agg(F.min("year").alias("first"), F.max("year").alias("last"))  # one row
    return (moves.join(F.broadcast(years), (F.col("order_year") > F.col("first")) & (F.col("order_year") <= F.col("last")))
            .groupBy("order_year", "from_segment", "to_segment").agg(F.count("*").alias("customers"), F.sum("change").alias("sales_change")))


def rfm_scores(behavior: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and spend scores 1..5 in near-equal groups.

    Each score numbers customers in its order with a distributed global
    numbering, then cuts the numbering into groups by arithmetic, instead of
    ``ntile`` over an unpartitioned window.
    """
    buyers = materialize(behavior.where(F.col("last_order_date").isNotNull())
                         .select("customer_key", "days_since_last", "order_count", "total_sales"), "buyers")
    n = buyers.count()  # one number, needed to cut the numbering into groups
    recency = number_rows(buyers, [F.col("days_since_last").desc_nulls_last(), "customer_key"], "_r")
    scored = recency.select("customer_key", "order_count", "total_sales", "_r")
    scored = number_rows(scored, ["order_count", "customer_key"], "_f")
    scored = number_rows(scored, [F.col("total_sales").asc_nulls_first(), "customer_key"], "_m")
    total = F.lit(n).cast("long")
    out = scored.select(
        "customer_key",
        row_count_groups("_r", total, groups).alias("recency"),
        row_count_groups("_f", total, groups).alias("frequency"),
        row_count_groups("_m", total, groups).alias("monetary"))
    return out.withColumn("rfm_cell", F.concat(F.col("recency").cast("string"),
                                               F.col("frequency").cast("string"),
                                               F.col("monetary").cast("string")))


def _top_k(totals: DataFrame, group: str, k: int, order_cols: list) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order_cols)
    # row_number with a limit is planned with WindowGroupLimit, which keeps
    # the top k per group in each task before the shuffle.
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_products_per_category(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling current products of each category.

    ``fact`` carries ``category`` and ``product_name``.
    """
    totals = (fact.where(F.col("product_key").isNotNull())
              .groupBy("product_key", "category", "product_name")
              .agg(_sum0("sales_amount").alias("total_sales")))
    top = _top_k(totals, "category", k, [F.col("total_sales").desc(), F.col("product_key").asc()])
    return top.select("category", "rank", "product_key", "product_name", "total_sales")


def top_customers_per_country(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest sales in each country.

    ``fact`` carries ``country`` and ``customer_number``.
    """
    totals = (fact.where(F.col("customer_key").isNotNull())
              .groupBy("customer_key", "country", "customer_number")
              .agg(_sum0("sales_amount").alias("total_sales")))
    top = _top_k(totals, "country", k, [F.col("total_sales").desc(), F.col("customer_key").asc()])
    return top.select("country", "rank", "customer_key", "customer_number", "total_sales")


def category_share_by_year(fact: DataFrame) -> DataFrame:
    """Each category's share of a year's sales. ``fact`` carries ``category``."""
    totals = (fact.where(F.col("order_date").isNotNull())
              .groupBy(F.year("order_date").alias("order_year"), "category")
              .agg(_sum0("sales_amount").alias("total_sales")))
    year_total = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return totals.withColumn(
        "share", F.when(year_total != 0, F.col("total_sales") / year_total).cast("double"))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_in_years(birthdate: F.Column, as_of: dt.date) -> F.Column:
    """Whole years completed from ``birthdate`` to ``as_of``."""
    ref = F.lit(as_of)
    before_birthday = ((F.month(ref) < F.month(birthdate)) |
                       ((F.month(ref) == F.month(birthdate)) & (F.dayofmonth(ref) < F.dayofmonth(birthdate))))
    return F.year(ref) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)


def customer_age_band_sales(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and sales by age band at the run date. ``fact`` carries ``birthdate``."""
    age = age_in_years(F.col("birthdate"), as_of)
    band = F.when(F.col("birthdate").isNull(), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, label)
    band = band.otherwise("65+")
    return (fact.where(F.col("customer_key").isNotNull())
            .groupBy(band.alias("age_band"))
            .agg(F.count_distinct("customer_key").alias("customers"),
                 _sum0("sales_amount").alias("total_sales")))


def gender_marital_sales(fact: DataFrame) -> DataFrame:
    """Customers, orders and sales by gender and marital status."""
    return (fact.where(F.col("customer_key").isNotNull())
            .groupBy("gender", "marital_status")
            .agg(F.count_distinct("customer_key").alias("customers"),
                 F.count_distinct("order_number").alias("orders"),
                 _sum0("sales_amount").alias("total_sales")))


def product_line_yoy_growth(fact: DataFrame) -> DataFrame:
    """Yearly sales per product line with growth over the previous calendar
    year. ``fact`` carries ``product_line``."""
    yearly = (fact.where(F.col("order_date").isNotNull())
              .groupBy("product_line", F.year("order_date").alias("order_year"))
              .agg(_sum0("sales_amount").alias("total_sales")))
    before = F.lag(F.struct("order_year", "total_sales")).over(Window.partitionBy("product_line").orderBy("order_year"))
    yearly = yearly.withColumn("_before", before).withColumn(
        "previous_sales", F.when(F.col("_before.order_year") == F.col("order_year") - 1, F.col("_before.total_sales")))
    growth = F.when(F.col("previous_sales") != 0,
                    (F.col("total_sales") - F.col("previous_sales")) / F.col("previous_sales"))
    return yearly.select("product_line", "order_year", "total_sales", "previous_sales",
                         growth.cast("double").alias("growth"))


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order: lines, products, quantity, sales, date and customer."""
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_key").alias("product_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.min("order_date").alias("order_date"),
        F.min("customer_key").alias("customer_key"))


def fulfilment_lead_times(sales: DataFrame) -> DataFrame:
    """Per order year of the cleansed lines: shipping lead time and late lines."""
    days = F.datediff(F.col("sls_ship_dt"), F.col("sls_order_dt"))
    late = F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull() & \
        (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return (sales.where(F.col("sls_order_dt").isNotNull())
            .groupBy(F.year("sls_order_dt").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("sls_ship_dt").alias("shipped_lines"),
                 F.avg(days).cast("double").alias("avg_ship_days"),
                 F.max(days).cast("int").alias("max_ship_days"),
                 F.count_if(late).alias("late_lines")))


def repeat_purchase_cohorts(fact: DataFrame) -> DataFrame:
    """Active customers per first-order month and months since it."""
    active = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", F.trunc("order_date", "month").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    per_month = (active.join(cohorts, "customer_key")
                 .groupBy("cohort_month", months.cast("int").alias("months_since"))
                 .agg(F.count(F.lit(1)).alias("active_customers")))
    return per_month.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


def unmatched_fact_keys(fact: DataFrame) -> DataFrame:
    """Rows and sales of the fact lacking a customer, a product or a date."""
    kinds = [("all_rows", F.lit(True)),
             ("no_customer", F.col("customer_key").isNull()),
             ("no_product", F.col("product_key").isNull()),
             ("no_order_date", F.col("order_date").isNull())]
    sums = fact.agg(*[F.count_if(cond).alias(f"{k}_rows") for k, cond in kinds],
                    *[_sum0_if(cond).alias(f"{k}_sales") for k, cond in kinds])
    stacked = ", ".join(f"'{k}', {k}_rows, {k}_sales" for k, _ in kinds)
    return sums.selectExpr(f"stack({len(kinds)}, {stacked}) as (kind, rows, total_sales)")


def _sum0_if(cond: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("sales_amount"))), F.lit(0)).cast("long")


def dimension_key_fanout(customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Natural keys with more than one dimension row."""
    cust = (customers_dim.groupBy(F.col("customer_id").cast("string").alias("natural_key"))
            .agg(F.count(F.lit(1)).alias("dimension_rows"))
            .select(F.lit("customer").alias("kind"), "natural_key", "dimension_rows"))
    prod = (products_dim.groupBy(norm("product_number").alias("natural_key"))
            .agg(F.count(F.lit(1)).alias("dimension_rows"))
            .select(F.lit("product").alias("kind"), "natural_key", "dimension_rows"))
    return cust.unionByName(prod).where(F.col("dimension_rows") > 1)


def unmatched_erp_customers(customers: DataFrame, erp_customers: DataFrame,
                            locations: DataFrame) -> DataFrame:
    """ERP demographic and location rows whose id matches no CRM customer."""
    keys = customers.select(norm("cst_key").alias("_k")).where(F.col("_k").isNotNull()).distinct()

    def unmatched(df: DataFrame, kind: str) -> DataFrame:
        probe = df.select("cid", norm("cid").alias("_c"))
        return (probe.join(keys, probe["_c"] == keys["_k"], "left_anti")
                .select(F.lit(kind).alias("kind"), "cid"))

    return unmatched(erp_customers, "demographics").unionByName(unmatched(locations, "location"))


def _with_days_late(orders: DataFrame) -> DataFrame:
    """Add to ``orders`` (order_number, order_date): prior_max_date, the latest date among orders of
    the same branch with a smaller number, and days_late, how far the order's own date is behind it.

    A branch is the first four characters of the order number. The running
    maximum is computed over a global sort of (branch, order number), so a
    branch holding most orders is still spread over many tasks.
    """
    prior = running_max_before(orders, F.substring("order_number", 1, 4), ["order_number"],
                               "order_date", "prior_max_date")
    return prior.withColumn("days_late", F.datediff(F.col("prior_max_date"), F.col("order_date")))


def late_entered_orders(sales: DataFrame, days: int = 90) -> DataFrame:
    """Orders dated more than ``days`` before the latest order date among
    orders of the same branch with a smaller number."""
    orders = (sales.groupBy("sls_ord_num").agg(F.min("sls_order_dt").alias("order_date"))
              .where(F.col("order_date").isNotNull())
              .select(F.col("sls_ord_num").alias("order_number"), "order_date"))
    return (_with_days_late(orders).where(F.col("days_late") > days)
            .select("order_number", "order_date", "prior_max_date", "days_late"))


def sales_by_branch_month(sales: DataFrame, days: int = 90) -> DataFrame:
    """Orders, lines, sales and late-entered orders (see ``late_entered_orders``) by branch and month.

    All lines of an order count in the month of the order's earliest date; orders without a date have
    a null month. Lines without an order number form one order of a null branch, which is never late.
    """
    orders = sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.min("sls_order_dt").alias("order_date"), F.count("*").alias("lines"), _sum0("sls_sales").alias("sales"))
    return (_with_days_late(orders)
            .groupBy(F.substring("order_number", 1, 4).alias("branch"), F.trunc("order_date", "month").alias("month"))
            .agg(F.count("*").alias("orders"), _sum0("lines").alias("lines"), _sum0("sales").alias("total_sales"),
                 F.count_if(F.col("days_late") > days).alias("late_orders")))


def _pairs_within_orders(lines: DataFrame) -> DataFrame:
    """(product_key_a, product_key_b, orders) for pairs a < b of distinct
    (order, product) rows, by an equi-join on the order."""
    a = lines.select("order_number", F.col("product_key").alias("product_key_a"))
    b = lines.select(F.col("order_number").alias("_o"), F.col("product_key").alias("product_key_b"))
    pairs = a.join(b, (a["order_number"] == b["_o"]) & (a["product_key_a"] < b["product_key_b"]))
    return pairs.groupBy("product_key_a", "product_key_b").agg(F.count(F.lit(1)).alias("_orders"))


def product_pair_affinity(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of products bought in the same order, in at least ``min_orders``
    orders, with their support among all orders.

    A product in fewer than ``min_orders`` orders cannot be part of a
    qualifying pair, so such products are removed first (the a-priori rule).
    Pairs come from an equi-join on the order, which adaptive execution splits
    where an order is very long, partially aggregated before the shuffle.
    """
    # Written once: it gives both the order total and the pairs.
    order_lines = materialize(fact.select("order_number", "product_key").distinct(), "order-lines")
    total = order_lines.where(F.col("order_number").isNotNull()).select("order_number").distinct().count()
    lines = order_lines.where(F.col("product_key").isNotNull() & F.col("order_number").isNotNull())
    frequent = (lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("_orders"))
                .where(F.col("_orders") >= min_orders).select("product_key"))
    counted = _pairs_within_orders(lines.join(frequent, "product_key", "left_semi"))
    return (counted.where(F.col("_orders") >= min_orders)
            .select("product_key_a", "product_key_b", F.col("_orders").cast("long").alias("orders_together"),
                    (F.col("_orders") / F.lit(max(total, 1))).cast("double").alias("support")))


def sales_by_country_category(fact: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Lines and sales by the country and category of the dimension rows that the fact's keys name. Sales are added up by key first."""
    by_key = fact.groupBy("customer_key", "product_key").agg(F.count("*").alias("lines"), F.sum("sales_amount").alias("sales"))
    named = (by_key.join(customers_dim.select("customer_key", "country"), "customer_key", "left")
             .join(products_dim.select("product_key", "category"), "product_key", "left"))
    return named.groupBy("country", "category").agg(F.sum("lines").alias("line_count"), F.sum("sales").alias("total_sales"))


def sales_reconciliation(raw_sales: DataFrame, sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and sales from the source to the fact, step by step: raw, amount_repair, customer_repeats, product_repeats and fact.

    A line that matches several customer or product rows stands in the fact several times. Those copies are not made here: only keys with
    more than one row are joined, with their number of rows. So the first four steps add up to the last, which is counted from ``fact``
    itself, unless the fact doesn't follow from the other tables.
    """
    repeats = lambda dim, key, name: dim.groupBy(key.alias(f"_{name}")).agg(F.count("*").alias(name)).where((F.col(name) > 1) & F.col(f"_{name}").isNotNull())
    lines = sales.select("sls_sales", F.col("sls_cust_id").alias("_customers"), norm("sls_prd_key").alias("_products"))
    lines = (lines.join(repeats(customers_dim, F.col("customer_id"), "customers"), "_customers", "left")
             .join(repeats(products_dim, norm("product_number"), "products"), "_products", "left"))
    customers, products, amount = F.coalesce("customers", F.lit(1)), F.coalesce("products", F.lit(1)), F.coalesce("sls_sales", F.lit(0)).cast("long")
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)
    counted = lines.agg(total(amount, "cleansed"), total(customers - 1, "customer_lines"), total((customers - 1) * amount, "customer_sales"),
                        total(customers * (products - 1), "product_lines"), total(customers * (products - 1) * amount, "product_sales"))
    ends = [df.agg(F.count("*").alias(f"{name}_lines"), total(F.col(column).cast("long"), f"{name}_sales")) for df, column, name in ((raw_sales, "sls_sales", "raw"), (fact, "sales_amount", "fact"))]
    step = lambda name, count, sales_: F.struct(F.lit(name).alias("step"), count.alias("line_count"), sales_.alias("sales_amount"))
    c = F.col
    steps = F.array(step("raw", c("raw_lines"), c("raw_sales")), step("amount_repair", F.lit(0).cast("long"), c("cleansed") - c("raw_sales")),
                    step("customer_repeats", c("customer_lines"), c("customer_sales")), step("product_repeats", c("product_lines"), c("product_sales")),
                    step("fact", c("fact_lines"), c("fact_sales")))
    return counted.crossJoin(ends[0]).crossJoin(ends[1]).select(F.inline(steps))  # one row each
