"""Retail invoice lines: cost expressions and spend aggregations shared by batch and streaming jobs.

Timestamps have no time zone. All rows with a null ``customer_id`` are treated as a single customer.
"""

import datetime
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    desc_nulls_last,
    isnotnull,
    min_by,
    row_number,
    struct,
    window,
)

from tallyframe.datasets.tables import SCHEMAS
from tallyframe.functions.numbers import finite
from tallyframe.operators.bands import range_join
from tallyframe.operators.ranking import top_n_rows
from tallyframe.operators.skew import probe_hot_keys, split_by_hot_keys
from tallyframe.operators.time_windows import WindowedTotals
from tallyframe.sources.csv_files import read_csv_by_title

LINE_SCHEMA = SCHEMAS["retail_lines"]
DAILY_SPEND_SCHEMA = "customer_id bigint, invoice_day date, total_cost double"
CUSTOMER_DAY_KEYS = ("customer_id", "invoice_day")

# Train/test split: lines before this timestamp form the training set, and later lines the test set.
TRAINING_CUTOFF = datetime.datetime(2011, 7, 1)


def title_key(title: str) -> str:
    """Normalize a column header so that variants such as ``InvoiceNo`` and ``invoice_no`` match."""
    return re.sub("[_ ]", "", title.lower())


def read_line_files(
    spark: SparkSession, path: str, schema: str = LINE_SCHEMA
) -> DataFrame:
    """Read retail CSV files, mapping each file's columns to the schema by header name."""
    return read_csv_by_title(spark, path, schema, title_key)


def line_cost() -> Column:
    """Return price times quantity: negative for returns, and null if either is null, NaN or infinite."""
    return finite(col("unit_price")) * col("quantity")


def invoice_day() -> Column:
    """Return the calendar date of the sale."""
    return col("invoice_date").cast("date")


def filter_dated_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``invoice_date``."""
    return lines_df.filter(col("invoice_date").isNotNull())


def is_within_allowed_lateness(allowed_lateness_days: int) -> Column:
    """Check that a line arrived 0 to ``allowed_lateness_days`` days after its sale date; null if undated."""
    return datediff("file_date", invoice_day()).between(0, allowed_lateness_days)


def line_sort_keys() -> list[Column]:
    """Return the sort keys for a customer's lines. Requires a ``line_cost`` column."""
    return [
        asc_nulls_last(name)
        for name in ("invoice_date", "invoice_no", "stock_code", "line_cost")
    ]


def aggregate_daily_spend(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``total_cost`` and any extra aggregates per customer and sale date."""
    grouped = filter_dated_lines(lines_df).groupBy(
        "customer_id", invoice_day().alias("invoice_day")
    )
    return grouped.agg(F.sum(line_cost()).alias("total_cost"), *extra_aggs)


def aggregate_spend_by_window(
    lines_df: DataFrame, window_duration: str = "1 day"
) -> DataFrame:
    """Compute ``total_cost`` per customer and tumbling window.

    Each window is identified by ``window_start`` and its date, ``invoice_day``. Windows include their start,
    exclude their end and are aligned to midnight of 1970-01-01.
    """
    windowed_df = lines_df.withColumn(
        "window_start", window("invoice_date", window_duration)["start"]
    )
    totals_df = windowed_df.groupBy("customer_id", "window_start").agg(
        F.sum(line_cost()).alias("total_cost")
    )
    start_date = col("window_start").cast("date").alias("invoice_day")
    return totals_df.select("customer_id", start_date, "window_start", "total_cost")


def build_sales_window_aggregation(
    window_hours: float = 24, slide_hours: float = 6, allowed_lateness_days: int = 7
) -> WindowedTotals:
    """Build the sliding-window aggregation of ``line_count`` and ``total_cost`` per country.

    It is meant for lines within the allowed lateness. Such a line may arrive at any hour of its last allowed
    day, so the watermark delay is one day longer than ``allowed_lateness_days``.
    """
    aggs = [count("*").alias("line_count"), F.sum(line_cost()).alias("total_cost")]
    window_duration = datetime.timedelta(hours=window_hours)
    slide_duration = datetime.timedelta(hours=slide_hours)
    watermark_delay = datetime.timedelta(days=allowed_lateness_days + 1)
    return WindowedTotals(
        "invoice_date",
        ["country"],
        aggs,
        window_duration,
        slide_duration,
        watermark_delay,
    )


def get_top_customer_days(spend_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` daily spend rows by cost, with ties broken by earliest day, then lowest customer id."""
    sort_keys = [
        desc_nulls_last("total_cost"),
        asc("invoice_day"),
        asc_nulls_last("customer_id"),
    ]
    return top_n_rows(spend_df, sort_keys, n)


def unique_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines, returning each with its earliest ``file_date`` and its duplicate counts.

    Lines are duplicates if they match on every column except ``file_date``. ``same_day_copies`` counts the
    duplicates that arrived on the earliest date, and ``later_copies`` those that arrived after it. Lines are
    shuffled once, except for those with a hot invoice key. These may all be duplicates, so they are
    pre-aggregated in each task and shuffled twice.
    """
    dedup_cols = lines_df.drop("file_date").columns

    def count_duplicates(df: DataFrame) -> DataFrame:
        daily_counts_df = df.groupBy(*dedup_cols, "file_date").agg(
            count("*").alias("copies")
        )
        first_day_count = min_by("copies", "file_date")
        return daily_counts_df.groupBy(*dedup_cols).agg(
            F.min("file_date").alias("file_date"),
            (first_day_count - 1).alias("same_day_copies"),
            (F.sum("copies") - first_day_count).alias("later_copies"),
        )

    hot_keys = probe_hot_keys(lines_df, ["invoice_no"])
    if hot_keys is None:
        return count_duplicates(lines_df.repartition(*dedup_cols))
    non_skewed_df, skewed_df = split_by_hot_keys(lines_df, ["invoice_no"], hot_keys)
    return count_duplicates(non_skewed_df.repartition(*dedup_cols)).union(
        count_duplicates(skewed_df)
    )


def best_sellers(lines_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products per sale date by units net of returns, with ties broken by stock code."""
    daily_units_df = (
        lines_df.dropna(subset=["invoice_date", "stock_code", "quantity"])
        .groupBy(invoice_day().alias("invoice_day"), "stock_code")
        .agg(F.sum("quantity").alias("units"))
    )
    rank = row_number().over(
        Window.partitionBy("invoice_day").orderBy(desc("units"), "stock_code")
    )
    ranked_df = daily_units_df.select(
        "invoice_day", rank.alias("place"), "stock_code", "units"
    )
    # Spark pushes this limit down into each task, before the shuffle by day.
    return ranked_df.filter(col("place") <= n)


def get_modal_prices(lines_df: DataFrame) -> DataFrame:
    """Return the most frequent ``unit_price`` per ``stock_code``, with ties broken by lowest price."""
    price_counts_df = lines_df.groupBy("stock_code", "unit_price").count()
    modal_price = F.min(struct(-col("count"), "unit_price"))["unit_price"]
    return price_counts_df.groupBy("stock_code").agg(modal_price.alias("unit_price"))


def exchange_offers(
    lines_df: DataFrame,
    min_price_ratio: float = 0.98,
    max_price_ratio: float = 1.02,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Range-join each returned line to every other product with a similar modal price.

    A product matches if its modal price is between ``min_price_ratio`` and ``max_price_ratio`` times the
    line's price, inclusive. It is added as ``offer_code`` and ``offer_price``. Only lines with a stock code
    and a finite, positive price are considered. With ``keep_unmatched``, a return without a match appears
    once, with null offer columns.
    """
    price = col("unit_price")
    priced_df = lines_df.filter(isnotnull("stock_code") & (finite(price) > 0))
    products_df = get_modal_prices(priced_df).toDF("offer_code", "offer_price")
    returns_df = priced_df.filter(col("quantity") < 0)
    is_other_product = col("offer_code") != col("stock_code")
    bounds = (price * min_price_ratio, price * max_price_ratio)
    join_type = "left" if keep_unmatched else "inner"
    return range_join(
        returns_df,
        products_df,
        col("offer_price"),
        *bounds,
        is_other_product,
        join_type
    )
