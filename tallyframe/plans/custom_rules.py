"""Queries built on pluggable user-defined Python logic."""

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallyframe.datasets import rules
from tallyframe.datasets.retail import (
    filter_dated_lines,
    invoice_day,
    line_cost,
    line_sort_keys,
)
from tallyframe.datasets.scores import get_factor_columns, parse_score
from tallyframe.datasets.tables import read_table
from tallyframe.functions.dates import month_label, month_start
from tallyframe.operators import custom, folds, scans

VISITS_AGGREGATOR = custom.GroupAggregator(
    rules.lines_to_visits, rules.merge_visits, rules.VISIT_SCHEMA, open_rows=1
)

STORE_CREDIT_RULE = scans.ScanRule(
    rules.CreditAccount,
    rules.settle_lines,
    rules.CREDIT_SCHEMA,
    scans.ScanCombiner(rules.spending_of, rules.chain_spending, rules.after_spending),
)


def people_initials_custom(
    spark: SparkSession, data_dir: str, rule: Callable[[str], str] = rules.initials
) -> DataFrame:
    """Return each person's initials, or null if the name is null.

    Use :func:`tallyframe.operators.custom.register_scalar_udf` to call the same function from SQL.
    """
    initials_udf = custom.make_scalar_udf(rule, "string")
    people_df = read_table(spark, data_dir, "people")
    return people_df.select(
        "person_id", initials_udf(col("person_name")).alias("initials")
    )


PEOPLE_INITIALS_CUSTOM_SQL = r"""
    SELECT person_id, replace(regexp_replace(person_name, '([^ ])[^ ]*', '\1', 'g'), ' ', '') AS initials
    FROM people
"""


def return_records_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a refund record for each retail line with a negative quantity."""
    lines_df = read_table(spark, data_dir, "retail_lines")
    projected_df = lines_df.select(
        "invoice_no", "stock_code", "customer_id", "quantity", "unit_price"
    )
    return custom.filter_and_map_records(
        projected_df, col("quantity") < 0, rules.to_refunds, rules.REFUND_SCHEMA
    )


RETURN_RECORDS_CUSTOM_SQL = """
    SELECT invoice_no, stock_code, customer_id, -quantity::BIGINT AS returned_units,
           CASE WHEN isfinite(unit_price) THEN returned_units * unit_price END AS refund
    FROM retail_lines WHERE quantity < 0
"""


def customer_month_streaks_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active day count and longest streak of consecutive active days per customer and month."""
    lines_df = filter_dated_lines(read_table(spark, data_dir, "retail_lines")).filter(
        isnotnull("customer_id")
    )
    group_keys = {
        "customer_id": col("customer_id"),
        "invoice_month": month_start(col("invoice_date")),
    }
    streaks_df = custom.summarise_groups(
        lines_df, group_keys, invoice_day(), rules.longest_streak, rules.STREAK_SCHEMA
    )
    return streaks_df.withColumn("invoice_month", month_label(col("invoice_month")))


CUSTOMER_MONTH_STREAKS_CUSTOM_SQL = """
    WITH days AS (
        SELECT DISTINCT customer_id, strftime(invoice_date, '%Y-%m') AS invoice_month,
               invoice_date::DATE AS day
        FROM retail_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    ), numbered AS (
        SELECT *, day - row_number() OVER (PARTITION BY customer_id, invoice_month ORDER BY day)::INT AS run
        FROM days
    ), runs AS (
        SELECT customer_id, invoice_month, min(day) AS first_day, count(*) AS length
        FROM numbered GROUP BY customer_id, invoice_month, run
    )
    SELECT customer_id, invoice_month, sum(length)::INT AS active_days, max(length)::INT AS longest_streak,
           first(first_day ORDER BY length DESC, first_day) AS streak_start
    FROM runs GROUP BY customer_id, invoice_month
"""


def customer_visits_custom(
    spark: SparkSession, data_dir: str, rule: custom.GroupAggregator = VISITS_AGGREGATOR
) -> DataFrame:
    """Sessionize each customer's lines into visits, split at gaps over 30 minutes, with line count and cost."""
    lines_df = filter_dated_lines(read_table(spark, data_dir, "retail_lines")).filter(
        isnotnull("customer_id")
    )
    return custom.apply_to_groups(
        lines_df, {"customer_id": col("customer_id")}, rule, [col("invoice_date")]
    )


CUSTOMER_VISITS_CUSTOM_SQL = """
    WITH lines AS (
        SELECT customer_id, invoice_date,
               CASE WHEN isfinite(unit_price) THEN unit_price * quantity END AS cost,
               invoice_date > lag(invoice_date) OVER in_time + INTERVAL 30 MINUTES AS follows_pause
        FROM retail_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
        WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoice_date)
    ), numbered AS (
        SELECT *,
               count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS visit
        FROM lines
    )
    SELECT customer_id, min(invoice_date) AS visit_start, max(invoice_date) AS visit_end,
           count(*) AS line_count, sum(cost) AS total_cost
    FROM numbered GROUP BY customer_id, visit
"""


def customer_credit_custom(
    spark: SparkSession, data_dir: str, rule: scans.ScanRule = STORE_CREDIT_RULE
) -> DataFrame:
    """Return each customer's running store credit balance and the amount due for each line."""
    lines_df = read_table(spark, data_dir, "retail_lines").withColumn(
        "line_cost", line_cost()
    )
    valid_df = filter_dated_lines(lines_df).filter(
        isnotnull("customer_id") & isnotnull("line_cost")
    )
    settled_df = scans.scan_groups(
        valid_df, {"customer_id": col("customer_id")}, line_sort_keys(), rule
    )
    position_col, *result_cols = settled_df.columns[len(valid_df.columns) :]
    line_cols = ["invoice_date", "invoice_no", "stock_code", "line_cost"]
    return settled_df.select("customer_id", position_col, *line_cols, *result_cols)


# The credit balance is the amount by which the cumulative net cost is below its previous maximum.
CUSTOMER_CREDIT_CUSTOM_SQL = """
    WITH lines AS (
        SELECT customer_id, invoice_date, invoice_no, stock_code, unit_price * quantity AS line_cost,
               row_number() OVER (
                   PARTITION BY customer_id ORDER BY invoice_date, invoice_no, stock_code, line_cost
               ) AS line_position
        FROM retail_lines
        WHERE isfinite(unit_price) AND COLUMNS(['quantity', 'customer_id', 'invoice_date']) IS NOT NULL
    ), summed AS (
        SELECT *, sum(line_cost::DECIMAL(38, 14)) OVER in_order AS net
        FROM lines WINDOW in_order AS (PARTITION BY customer_id ORDER BY line_position)
    ), peaks AS (
        SELECT *, greatest(0, max(net) OVER (
                   PARTITION BY customer_id ORDER BY line_position
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               )) AS peak
        FROM summed
    )
    SELECT customer_id, line_position, invoice_date, invoice_no, stock_code, line_cost,
           greatest(peak - net, 0)::DOUBLE AS credit_left, greatest(net - peak, 0)::DOUBLE AS amount_due
    FROM peaks
"""


def score_correlations_custom(
    spark: SparkSession, data_dir: str, max_merged: int = folds.DEFAULT_MAX_MERGED
) -> DataFrame:
    """Compute pairwise covariance and correlation of exam scores, using rows where both scores are present."""
    exams_df = read_table(spark, data_dir, "student_scores")
    score_cols = exams_df.drop(*get_factor_columns(exams_df)).columns
    accumulator = folds.Accumulator(
        empty=partial(rules.no_pair_sums, len(score_cols)),
        add=rules.add_pair_sums,
        merge=operator.add,
        finish=partial(rules.correlations, score_cols),
        schema=rules.CORRELATION_SCHEMA,
    )
    scores_df = exams_df.select(*[parse_score(name).alias(name) for name in score_cols])
    return folds.fold_table(scores_df, accumulator, max_merged)


SCORE_CORRELATIONS_CUSTOM_SQL = """
    WITH subjects(place, name) AS (
        VALUES (1, 'math_score'), (2, 'reading_score'), (3, 'writing_score')
    ), sittings AS (
        SELECT [CASE WHEN regexp_full_match(score, ' *[0-9]{1,3} *') THEN trim(score)::DOUBLE END
                FOR score IN [math_score, reading_score, writing_score]] AS points
        FROM student_scores
    ), pairs AS (
        SELECT one.name AS score_a, other.name AS score_b, points[one.place] AS a, points[other.place] AS b
        FROM subjects AS one JOIN subjects AS other ON one.place <= other.place
        LEFT JOIN sittings ON points[one.place] + points[other.place] IS NOT NULL
    )
    SELECT score_a, score_b, count(a) AS n, avg(a) AS mean_a, avg(b) AS mean_b,
           covar_samp(a, b) AS covariance,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
    FROM pairs GROUP BY score_a, score_b
"""
