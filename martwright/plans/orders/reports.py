"""Reports on the order warehouse and on the data quality of its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    least,
    lit,
    max_by,
    min_by,
    quarter,
    struct,
    when,
    year,
)

from martwright.frames import (
    LINE_NO_COL,
    aggregate_entries,
    conform_to_schema,
    union_all,
)
from martwright.functions.dates import date_of_key, year_month
from martwright.functions.numbers import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    gross_amount,
    apply_percent_discount,
    percent_of,
)
from martwright.functions.text import fill_null
from martwright.operators.lookups import lookup
from martwright.operators.outliers import outliers_by_group
from martwright.plans.orders.star import OrderStar
from martwright.plans.orders.tables import COUNTERS, DIM_DATE, QUARANTINE, RUN_LOG
from martwright.plans.orders.validation import VALIDATION_RULES, SALES_CHANNELS
from martwright.scratch import materialize


def summarize_kpis(star: OrderStar) -> DataFrame:
    """Return one KPI row: row counts over all attempts, including replays, plus current fact rows and net sales."""
    return _sum_columns(
        star.warehouse.read(RUN_LOG).select(
            "rows_read", "rows_valid", "rows_rejected", "rows_duplicated"
        ),
        star.facts().selectExpr(
            "1 AS fact_rows_current", "net_amount AS total_net_sales"
        ),
    )


def summarize_warehouse(star: OrderStar) -> DataFrame:
    """Return a one-row summary of the current snapshot of the stored tables. Later commits do not affect it."""
    read = star.warehouse.read
    return _sum_columns(
        read(RUN_LOG).filter("status = 'success'").selectExpr("1 AS successful_runs"),
        star.facts().selectExpr("1 AS fact_rows", "net_amount AS total_net_sales"),
        read(QUARANTINE).selectExpr("1 AS quarantine_rows"),
        read(DIM_DATE).selectExpr("1 AS date_rows"),
    )


def list_load_attempts(star: OrderStar) -> DataFrame:
    """List every logged attempt with its counters, the resulting table row counts, and whether it logged an error."""
    return star.warehouse.read(RUN_LOG).selectExpr(
        "run_id",
        "batch AS batch_label",
        "status",
        *COUNTERS,
        "fact_rows_after",
        "quarantine_rows_after",
        "error_message IS NOT NULL AS has_error_message",
    )


def count_stored_per_batch(star: OrderStar) -> DataFrame:
    """Return each successful run of a numbered batch with that batch's quarantine and current fact row counts."""
    stored_df = union_all(
        [
            star.warehouse.read(QUARANTINE).selectExpr(
                "source_batch AS batch", "1 AS quarantine_rows"
            ),
            star.facts().selectExpr("source_batch AS batch", "1 AS fact_rows"),
        ]
    )
    counts_df = stored_df.groupBy("batch").agg(
        *(count(name).alias(name) for name in ("quarantine_rows", "fact_rows"))
    )
    runs_df = (
        star.warehouse.read(RUN_LOG)
        .filter("status = 'success'")
        .join(counts_df, "batch", "left")
        .fillna(0)
    )
    return runs_df.selectExpr(
        "try_cast(batch AS int) AS batch_no", *COUNTERS, "quarantine_rows", "fact_rows"
    )


def compute_reject_rates(validated_df: DataFrame) -> DataFrame:
    """Compute each observed reason code's reject rate per batch, including zeros, with the previous batch's rate."""
    aggregations = {
        code: {
            "rejected": count_if(col("reason_code") == code),
            "rows_read": count("*"),
        }
        for code in VALIDATION_RULES
    }
    reason_window = Window.partitionBy("reason_code")
    return (
        aggregate_entries(validated_df, "reason_code", aggregations, by=["batch_no"])
        .withColumn("reject_rate", col("rejected") / col("rows_read"))
        .withColumn(
            "previous_rate", lag("reject_rate").over(reason_window.orderBy("batch_no"))
        )
        .withColumn("_occurs", F.max("rejected").over(reason_window) > 0)
        .filter("_occurs")
        .drop("_occurs")
    )


def segment_channel_sales(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate quarterly sales by current customer segment, current product category and sales channel."""
    enriched_df = lookup(
        sales_df, customers_df.select("customer_id", "segment"), ["customer_id"]
    )
    enriched_df = lookup(
        enriched_df, products_df.select("product_id", "category"), ["product_id"]
    )
    order_date = date_of_key("date_key")
    return enriched_df.groupBy(
        year(order_date).alias("year"),
        quarter(order_date).alias("quarter"),
        "segment",
        "category",
        "sales_channel",
    ).agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("quantity").alias("units"),
        F.sum("gross_amount").alias("gross_sales"),
        F.sum("net_amount").alias("net_sales"),
    )


def summarize_customers(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return one row per customer, with or without orders. Every measure uses partial aggregation to handle skew."""
    channel_ranks = [
        struct(
            (-count_if(col("sales_channel") == name)).alias("rank"),
            lit(name).alias("name"),
        )
        for name in SALES_CHANNELS
    ]
    return (
        union_all([sales_df, customers_df.select("customer_id")])
        .groupBy("customer_id")
        .agg(
            count("date_key").alias("order_count"),
            count_distinct("product_id").alias("product_count"),
            fill_null(F.sum("net_amount"), 0).cast(AMOUNT_TYPE).alias("net_sales"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
            when(count("date_key") > 0, least(*channel_ranks)["name"]).alias(
                "usual_channel"
            ),
        )
    )


def find_price_outliers(sales_df: DataFrame) -> DataFrame:
    """Find orders whose price is valid but outside their product's IQR fences, e.g. from a misplaced decimal point."""
    prices_df = materialize(sales_df.select("order_id", "product_id", "unit_price"))
    output_schema = {
        "order_id": "string",
        "product_id": "string",
        "unit_price": PRICE_TYPE,
        "lower_fence": "double",
        "upper_fence": "double",
        "side": "string",
    }
    return conform_to_schema(
        outliers_by_group(prices_df, "unit_price", ["product_id"]), output_schema
    )


def dedup_policy_totals(valid_df: DataFrame) -> DataFrame:
    """Compare net sales when keeping each order's ``first``, ``last`` or ``latest`` valid row, in one aggregation."""
    net_amount = col("net_amount")
    line_no = col(LINE_NO_COL)
    priced_df = valid_df.withColumn(
        "net_amount",
        apply_percent_discount(gross_amount("quantity", "unit_price"), "discount_pct"),
    )
    orders_df = priced_df.groupBy("order_id").agg(
        min_by(net_amount, line_no).alias("first"),
        max_by(net_amount, line_no).alias("last"),
        max_by(net_amount, struct("updated_at", line_no)).alias("latest"),
    )
    aggregations = {
        policy: {
            "order_count": count("*"),
            "net_sales": fill_null(F.sum(policy), 0).cast(AMOUNT_TYPE),
            "orders_unlike_latest": count_if(col(policy) != col("latest")),
        }
        for policy in ("first", "last", "latest")
    }
    return aggregate_entries(orders_df, "policy", aggregations)


def rounding_differences(sales_df: DataFrame) -> DataFrame:
    """Compare stored monthly net sales with the back-office calculation, which rounds the discount instead."""
    back_office_net = col("gross_amount") - percent_of(
        gross_amount("quantity", "unit_price"), "discount_pct"
    )
    sales_by_month = sales_df.withColumn("_other", back_office_net).groupBy(
        year_month(date_of_key("date_key")).alias("year_month")
    )
    return sales_by_month.agg(
        count("*").alias("order_count"),
        count_if(col("net_amount") != col("_other")).alias("orders_differing"),
        F.sum("net_amount").alias("net_rounded"),
        F.sum("_other").alias("discount_rounded"),
    )


def _sum_columns(*dfs: DataFrame) -> DataFrame:
    """Sum every column of the given DataFrames into a single row, returning zero for columns with no values."""
    combined_df = union_all(dfs)
    return combined_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in combined_df.columns)
    )
