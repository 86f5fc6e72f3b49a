"""Spend, basket and data quality queries over ``retail_lines``."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_from_unix_date,
    get,
    grouping_id,
    isnan,
    isnotnull,
    isnull,
    lit,
    size,
    unix_date,
)

from tallyframe.datasets.retail import (
    TRAINING_CUTOFF,
    aggregate_daily_spend,
    filter_dated_lines,
    exchange_offers,
    line_cost,
    line_sort_keys,
)
from tallyframe.datasets.tables import read_table
from tallyframe.functions.dates import month_label, month_start, weekday_name
from tallyframe.jobs.retail import load_deduplicated_lines, publish_best_sellers
from tallyframe.literals import create_literal_df
from tallyframe.operators import reshape
from tallyframe.operators.factors import approximate_median_cube
from tallyframe.operators.frames import Framed, Range, Rows, with_window_aggregates
from tallyframe.operators.joins import with_group_aggregates
from tallyframe.operators.profile import estimate_level_counts, profile_columns
from tallyframe.operators.ranking import lower_median, with_group_row_number
from tallyframe.storage import checkpoint, generate_scratch_path

LINES_WITH_COST_SUBQUERY = """(
    SELECT *, invoice_date::DATE AS invoice_day, strftime(invoice_date, '%Y-%m') AS invoice_month,
           CASE WHEN isfinite(unit_price) THEN unit_price * quantity END AS cost
    FROM retail_lines
)"""

DAILY_SPEND_SUBQUERY = f"""(
    SELECT customer_id, invoice_day, sum(cost) AS total_cost
    FROM {LINES_WITH_COST_SUBQUERY} WHERE invoice_day IS NOT NULL GROUP BY ALL
)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def retail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and compute summary statistics for quantity and price."""
    measures = {name: col(name) for name in ("quantity", "unit_price")}
    return profile_columns(_lines(spark, data_dir), measures).select(
        "column_name",
        "row_count",
        "missing_count",
        "mean",
        "stddev",
        "min_number",
        "max_number",
    )


RETAIL_PROFILE_SQL = " UNION ALL BY NAME ".join(
    [
        f"""SELECT '{name}' AS column_name, count(*) AS row_count,
                   count(*) FILTER ({name} IS NULL OR isnan({name})) AS missing_count,
                   avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_number, max(x) AS max_number
            FROM (SELECT *, CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS x FROM retail_lines)"""
        for name in ("quantity", "unit_price")
    ]
    + [
        f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing_count
            FROM retail_lines"""
        for name in "invoice_no stock_code description invoice_date customer_id country file_date".split()
    ]
)


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinalities to identify suitable cube factors."""
    columns = [
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "customer_id",
        "country",
    ]
    return estimate_level_counts(_lines(spark, data_dir), columns)


def retail_fill_missing(
    spark: SparkSession, data_dir: str, fill_text: str = "unknown"
) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with ``fill_text``, recording what was missing."""
    flagged = _lines(spark, data_dir).withColumns(
        {"price_was_null": isnull("unit_price"), "price_was_nan": isnan("unit_price")}
    )
    return reshape.fill_missing(
        flagged, number=0, text=fill_text, count_as="filled_values"
    )


RETAIL_FILL_MISSING_SQL = """
    SELECT coalesce(l.invoice_no, 0) AS invoice_no, coalesce(l.stock_code, 'unknown') AS stock_code,
           coalesce(l.description, 'unknown') AS description, coalesce(l.quantity, 0) AS quantity,
           l.invoice_date, if(NOT isnan(l.unit_price), l.unit_price, 0) AS unit_price,
           coalesce(l.customer_id, 0) AS customer_id, coalesce(l.country, 'unknown') AS country, l.file_date,
           l.unit_price IS NULL AS price_was_null, coalesce(isnan(l.unit_price), false) AS price_was_nan,
           list_sum([l.invoice_no IS NULL, l.stock_code IS NULL, l.description IS NULL, l.quantity IS NULL,
                     l.customer_id IS NULL, l.country IS NULL, price_was_null, price_was_nan])::INT
           AS filled_values
    FROM retail_lines AS l
"""


def retail_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the training and test sets, even if one is empty."""
    splits = reshape.split_by_time(
        _lines(spark, data_dir), "invoice_date", TRAINING_CUTOFF
    )
    train_summary, test_summary = (
        lines.agg(
            lit(name).alias("split_name"),
            count("*").alias("line_count"),
            F.min("invoice_date").alias("earliest"),
            F.max("invoice_date").alias("latest"),
        )
        for name, lines in zip((reshape.TRAIN, reshape.TEST), splits, strict=True)
    )
    return train_summary.union(test_summary)


RETAIL_TIME_SPLIT_SQL = """
    SELECT 'train' AS split_name, count(*) AS line_count,
           min(invoice_date) AS earliest, max(invoice_date) AS latest
    FROM retail_lines WHERE invoice_date < '2011-07-01'
    UNION ALL
    SELECT 'test', count(*), min(invoice_date), max(invoice_date)
    FROM retail_lines WHERE invoice_date >= '2011-07-01'
"""


def returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null customer IDs that appear in both the training and test periods."""
    customer_lines = _lines(spark, data_dir).filter(isnotnull("customer_id"))
    train, test = reshape.split_by_time(customer_lines, "invoice_date", TRAINING_CUTOFF)
    # Deduplicate first: ``intersect`` only does so after its join, which a hot customer key would skew.
    return (
        train.select("customer_id")
        .distinct()
        .intersect(test.select("customer_id").distinct())
    )


RETURNING_CUSTOMERS_SQL = """
    SELECT customer_id FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
    HAVING min(invoice_date) < '2011-07-01' AND max(invoice_date) >= '2011-07-01'
"""


def retail_line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's cost, its cost truncated to an integer, and its arrival delay in days."""
    return (
        _lines(spark, data_dir)
        .withColumn("line_cost", line_cost())
        .selectExpr(
            "invoice_no",
            "customer_id",
            "line_cost",
            "try_cast(line_cost AS BIGINT) AS whole_cost",
            "datediff(file_date, CAST(invoice_date AS DATE)) AS days_late",
        )
    )


RETAIL_LINE_COSTS_SQL = f"""
    SELECT invoice_no, customer_id, cost AS line_cost, try_cast(trunc(cost) AS BIGINT) AS whole_cost,
           (file_date - invoice_day)::INT AS days_late
    FROM {LINES_WITH_COST_SUBQUERY}
"""


def retail_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines delivered per day from the first to the last file date, filling missing days with 0."""
    daily_counts = checkpoint(
        _lines(spark, data_dir).groupBy(unix_date("file_date").alias("id")).count()
    )
    first_day, last_day = daily_counts.agg(F.min("id"), F.max("id")).first()
    date_spine = (
        spark.range(0) if first_day is None else spark.range(first_day, last_day + 1)
    )
    return date_spine.join(daily_counts, "id", "left").select(
        date_from_unix_date("id").alias("file_date"),
        coalesce("count", lit(0)).alias("line_count"),
    )


RETAIL_DELIVERY_CALENDAR_SQL = """
    WITH days AS (
        SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
        FROM retail_lines
    )
    SELECT file_date, count(retail_lines.file_date) AS line_count
    FROM days LEFT JOIN retail_lines USING (file_date) GROUP BY file_date
"""


def customer_invoice_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's invoices by their earliest line timestamp, with nulls last."""
    lines = _lines(spark, data_dir).filter(
        isnotnull("customer_id") & isnotnull("invoice_no")
    )
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("invoice_time")
    )
    sort_keys = [asc_nulls_last("invoice_time"), asc("invoice_no")]
    return with_group_row_number(
        invoices, ["customer_id"], sort_keys, "sequence_no", probe=lines
    )


CUSTOMER_INVOICE_SEQUENCE_SQL = """
    SELECT customer_id, invoice_no, min(invoice_date) AS invoice_time,
           row_number() OVER (PARTITION BY customer_id ORDER BY min(invoice_date) NULLS LAST, invoice_no)
           AS sequence_no
    FROM retail_lines WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL
    GROUP BY customer_id, invoice_no
"""


def customer_median_line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower median line cost per customer, regardless of group size."""
    costs = _lines(spark, data_dir).select("customer_id", line_cost().alias("cost"))
    return lower_median(costs, ["customer_id"], "cost", "median_cost")


CUSTOMER_MEDIAN_LINE_COST_SQL = f"""
    SELECT customer_id, count(*) AS n, list(cost ORDER BY cost)[(count(*) + 1) // 2] AS median_cost
    FROM {LINES_WITH_COST_SUBQUERY} WHERE cost IS NOT NULL GROUP BY customer_id
"""


def approx_median_cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median line cost by country and weekday, with all subtotals."""
    costs = (
        _lines(spark, data_dir)
        .filter(isnotnull("invoice_date"))
        .withColumns(
            {"day_of_week": weekday_name(col("invoice_date")), "cost": line_cost()}
        )
    )
    return approximate_median_cube(
        costs, ["country", "day_of_week"], "cost", "median_cost"
    )


def lines_with_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's line count and total spend to each line."""
    costs = _lines(spark, data_dir).select(
        "invoice_no", "stock_code", "customer_id", line_cost().alias("line_cost")
    )
    aggregates = [
        count("*").alias("customer_lines"),
        F.sum("line_cost").alias("customer_cost"),
    ]
    return with_group_aggregates(costs, ["customer_id"], *aggregates)


LINES_WITH_CUSTOMER_TOTALS_SQL = f"""
    SELECT invoice_no, stock_code, customer_id, cost AS line_cost,
           count(*) OVER customer AS customer_lines, sum(cost) OVER customer AS customer_cost
    FROM {LINES_WITH_COST_SUBQUERY} WINDOW customer AS (PARTITION BY customer_id)
"""


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend per customer, with a running total and rolling sums over 7 days and 3 active days.

    The windows run over daily totals, so even the largest customer has only one row per calendar day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day_number")
    windows = {
        "running_cost": customer_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "week_cost": customer_window.rangeBetween(-6, Window.currentRow),
        "last_three_cost": customer_window.rowsBetween(-2, Window.currentRow),
    }
    daily_spend = aggregate_daily_spend(_lines(spark, data_dir)).withColumn(
        "day_number", unix_date("invoice_day")
    )
    return daily_spend.select(
        "customer_id",
        "invoice_day",
        col("total_cost").alias("day_cost"),
        *[
            F.sum("total_cost").over(window).alias(name)
            for name, window in windows.items()
        ],
    )


CUSTOMER_RUNNING_SPEND_SQL = f"""
    SELECT customer_id, invoice_day, total_cost AS day_cost,
           sum(total_cost) OVER (by_day ROWS UNBOUNDED PRECEDING) AS running_cost,
           sum(total_cost) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS week_cost,
           sum(total_cost) OVER (by_day ROWS 2 PRECEDING) AS last_three_cost
    FROM {DAILY_SPEND_SUBQUERY} WINDOW by_day AS (PARTITION BY customer_id ORDER BY invoice_day)
"""


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count and spend by country, customer and month, with subtotals and a grand total."""
    # Pre-aggregate at the finest grain so each line is aggregated once instead of four times.
    monthly_totals = (
        _lines(spark, data_dir)
        .groupBy(
            "country",
            "customer_id",
            month_start(col("invoice_date")).alias("invoice_month"),
        )
        .agg(count("*").alias("line_count"), F.sum(line_cost()).alias("total_cost"))
        .withColumn("invoice_month", month_label(col("invoice_month")))
    )
    # Spark's rollup omits the grand total for empty input, so add a zero-count placeholder row.
    placeholder = create_literal_df(
        spark, [(None, None, None, 0, None)], monthly_totals.schema
    )
    totals = (
        monthly_totals.union(placeholder)
        .rollup("country", "customer_id", "invoice_month")
        .agg(
            grouping_id().cast("bigint").alias("grouping_id"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_cost").alias("total_cost"),
        )
    )
    return totals.filter((col("line_count") > 0) | (col("grouping_id") == 0b111))


SPEND_ROLLUP_SQL = f"""
    SELECT country, customer_id, invoice_month, grouping(country, customer_id, invoice_month) AS grouping_id,
           count(*) AS line_count, sum(cost) AS total_cost
    FROM {LINES_WITH_COST_SUBQUERY} GROUP BY ROLLUP (country, customer_id, invoice_month)
"""


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each invoice's stock codes into a sorted array, with its size and first two elements."""
    lines = _lines(spark, data_dir).filter(isnotnull("invoice_no"))
    return reshape.collect_sorted(
        lines, ["invoice_no"], "stock_code", "stock_codes"
    ).withColumns(
        {
            "basket_size": size("stock_codes"),
            "first_code": get("stock_codes", 0),
            "second_code": get("stock_codes", 1),
        }
    )


INVOICE_BASKETS_SQL = """
    SELECT invoice_no,
           coalesce(list(stock_code ORDER BY stock_code) FILTER (stock_code IS NOT NULL), []) AS stock_codes,
           len(stock_codes)::INT AS basket_size, stock_codes[1] AS first_code, stock_codes[2] AS second_code
    FROM retail_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in the product descriptions of all lines."""
    return reshape.count_words(_lines(spark, data_dir), "description")


DESCRIPTION_WORD_COUNTS_SQL = r"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_split_to_array(description, '[ \t\r\n]')) AS word FROM retail_lines)
    WHERE word <> '' GROUP BY word
"""


def retail_unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return deduplicated lines with their first file date and same-day/later duplicate counts."""
    return load_deduplicated_lines(
        _lines(spark, data_dir), generate_scratch_path(spark, "unique_lines")
    )


RETAIL_UNIQUE_LINES_SQL = """
    SELECT * EXCLUDE (deliveries), list_min(deliveries) AS file_date,
           len([day FOR day IN deliveries IF day = list_min(deliveries)]) - 1 AS same_day_copies,
           len(deliveries) - same_day_copies - 1 AS later_copies
    FROM (SELECT * EXCLUDE (file_date), list(file_date) AS deliveries FROM retail_lines GROUP BY ALL)
"""


def daily_best_sellers(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Publish and return each day's ``top_n`` products by units sold."""
    return publish_best_sellers(
        _lines(spark, data_dir),
        generate_scratch_path(spark, "best_sellers"),
        count=top_n,
    )


DAILY_BEST_SELLERS_SQL = f"""
    SELECT invoice_day,
           row_number() OVER (PARTITION BY invoice_day ORDER BY units DESC, stock_code)::INT AS place,
           stock_code, units
    FROM (
        SELECT invoice_day, stock_code, sum(quantity)::BIGINT AS units FROM {LINES_WITH_COST_SUBQUERY}
        WHERE invoice_day IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
    )
    QUALIFY place <= 10
"""


def customer_line_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-customer window aggregates of line cost to each dated line.

    These are a running total, a rolling 100-row sum, a centred 21-row maximum and a trailing 24-hour sum.
    """
    lines_with_cost = filter_dated_lines(_lines(spark, data_dir)).withColumn(
        "line_cost", line_cost()
    )
    line_cols = ["invoice_date", "invoice_no", "stock_code", "line_cost"]
    trailing_day_frame = Range(
        "invoice_date", datetime.timedelta(hours=-24), datetime.timedelta()
    )
    aggregates = {
        "running_cost": Framed("sum", "line_cost", Rows(None, 0)),
        "recent_cost": Framed("sum", "line_cost", Rows(-99, 0)),
        "nearby_max": Framed("max", "line_cost", Rows(-10, 10)),
        "trailing_day_cost": Framed("sum", "line_cost", trailing_day_frame),
    }
    lines = lines_with_cost.select("customer_id", *line_cols)
    windowed = with_window_aggregates(
        lines, ["customer_id"], line_sort_keys(), aggregates, "line_position"
    )
    return windowed.select("customer_id", "line_position", *line_cols, *aggregates)


CUSTOMER_LINE_FRAMES_SQL = f"""
    WITH lines AS (
        SELECT customer_id, row_number() OVER (
                   PARTITION BY customer_id ORDER BY invoice_date, invoice_no, stock_code, cost
               ) AS line_position, invoice_date, invoice_no, stock_code, cost AS line_cost
        FROM {LINES_WITH_COST_SUBQUERY} WHERE invoice_date IS NOT NULL
    )
    SELECT *, sum(line_cost) OVER (in_order ROWS UNBOUNDED PRECEDING) AS running_cost,
           sum(line_cost) OVER (in_order ROWS 99 PRECEDING) AS recent_cost,
           max(line_cost) OVER (in_order ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS nearby_max,
           sum(line_cost) OVER (in_time RANGE INTERVAL 24 HOURS PRECEDING) AS trailing_day_cost
    FROM lines
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY line_position),
           in_time AS (PARTITION BY customer_id ORDER BY invoice_date)
"""


def return_exchange_offers(
    spark: SparkSession,
    data_dir: str,
    lowest: float = 0.98,
    highest: float = 1.02,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Range join each returned item to other products with a similar modal price (within 2% by default)."""
    required_cols = [
        "invoice_no",
        "customer_id",
        "stock_code",
        "unit_price",
        "quantity",
    ]
    lines = _lines(spark, data_dir).select(*required_cols)
    return exchange_offers(lines, lowest, highest, keep_unmatched).drop("quantity")


RETURN_EXCHANGE_OFFERS_SQL = """
    WITH priced AS (
        FROM retail_lines WHERE stock_code IS NOT NULL AND isfinite(unit_price) AND unit_price > 0
    ), products AS (
        SELECT stock_code AS offer_code, unit_price AS offer_price FROM priced GROUP BY stock_code, unit_price
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, unit_price) = 1
    )
    SELECT invoice_no, customer_id, stock_code, unit_price, offer_code, offer_price
    FROM priced JOIN products ON offer_price BETWEEN 0.98::DOUBLE * unit_price AND 1.02::DOUBLE * unit_price
    WHERE quantity < 0 AND offer_code <> stock_code
"""
