"""Feature engineering and clustering for retail lines, and features and an additive model for exam scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallyframe.datasets.retail import TRAINING_CUTOFF
from tallyframe.datasets.scores import (
    DEFAULT_TARGET,
    get_factor_columns,
    parse_score,
    compute_cell_moments,
)
from tallyframe.datasets.tables import read_table
from tallyframe.jobs.models import (
    PRICE_AND_COUNTRY_STAGES,
    SPARSE_CATEGORICAL_COLUMNS,
    SPARSE_NUMERIC_COLUMNS,
    fit_cell_effects,
    split_by_cutoff,
    get_training_lines,
)
from tallyframe.literals import create_literal_df
from tallyframe.ml.additive import fit_additive_model
from tallyframe.ml.chain import FeatureChain, fit_chain
from tallyframe.ml.clusters import cluster_costs
from tallyframe.ml.encoding import fit_encoding
from tallyframe.ml.features import prepare_features
from tallyframe.ml.line_clusters import (
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    fit_line_clusters,
)
from tallyframe.operators.reshape import split_name
from tallyframe.plans.scores import FACTORS, SCORES_BY_LEVEL_SUBQUERY
from tallyframe.storage import checkpoint, generate_scratch_path

_CLUSTERED_SCHEMA = (
    "split_name string, features array<double>, cluster_id int, centre array<double>"
)


def retail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each dated line, using a weekday encoding fitted on the training set."""
    prepared = prepare_features(read_table(spark, data_dir, "retail_lines"))
    line_cols = ["invoice_no", "customer_id", "invoice_date"]
    return prepared.lines.select(
        *line_cols, "split_name", "day_of_week", "day_of_week_index", "features"
    )


RETAIL_FEATURES_SQL = """
    WITH lines AS (
        SELECT *, if(invoice_date < '2011-07-01', 'train', 'test') AS split_name,
               dayname(invoice_date) AS day_of_week
        FROM retail_lines WHERE invoice_date IS NOT NULL
    ), encoding AS (
        SELECT day_of_week, row_number() OVER (ORDER BY count(*) DESC, day_of_week)::INT - 1 AS position,
               count(*) OVER () AS weekdays
        FROM lines WHERE split_name = 'train' GROUP BY day_of_week
    )
    SELECT coalesce(invoice_no, 0) AS invoice_no, coalesce(customer_id, 0) AS customer_id, invoice_date,
           split_name, day_of_week, position AS day_of_week_index,
           CASE WHEN position IS NOT NULL THEN
               [if(NOT isnan(unit_price), unit_price, 0), coalesce(quantity, 0)]
               || list_transform(range(weekdays - 1), lambda slot: (slot = position)::DOUBLE)
           END AS features
    FROM lines LEFT JOIN encoding USING (day_of_week)
"""


def retail_sparse_features(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = SPARSE_CATEGORICAL_COLUMNS,
    numbers: Sequence[str] = SPARSE_NUMERIC_COLUMNS,
) -> DataFrame:
    """Build a sparse feature vector for each dated line.

    By default, the products, customers and invoices seen in the training set are one-hot encoded.
    """
    lines = read_table(spark, data_dir, "retail_lines")
    encoding = fit_encoding(get_training_lines(lines), categories, numbers)
    inputs = split_by_cutoff(lines).select(
        *dict.fromkeys([*categories, *numbers]), "split_name"
    )
    return encoding.transform_sparse(inputs).select(
        *categories,
        "split_name",
        "level_indexes",
        col("features.size").alias("vector_size"),
        col("features.indexes").alias("slot_indexes"),
        col("features.values").alias("slot_values"),
    )


_LINES_WITH_SPLIT_SUBQUERY = """(
    SELECT *, if(invoice_date < '2011-07-01', 'train', 'test') AS split_name
    FROM retail_lines WHERE invoice_date IS NOT NULL
)"""


def _build_category_index_sql(category_col: str) -> str:
    return f"""(
        SELECT {category_col}, row_number() OVER (ORDER BY count(*) DESC, {category_col}::VARCHAR) - 1 AS place
        FROM lines WHERE split_name = 'train' AND {category_col} IS NOT NULL GROUP BY {category_col}
    )"""


RETAIL_SPARSE_FEATURES_SQL = f"""
    WITH lines AS {_LINES_WITH_SPLIT_SUBQUERY}, products AS {_build_category_index_sql("stock_code")},
    customers AS {_build_category_index_sql("customer_id")}, invoices AS {_build_category_index_sql("invoice_no")}, sizes AS (
        SELECT [(SELECT count(*) FROM products), (SELECT count(*) FROM customers),
                (SELECT count(*) FROM invoices)] AS k
    ), indexed AS (
        SELECT lines.*, k, [products.place, customers.place, invoices.place] AS places,
               [0, 1, 2 + places[1], 2 + k[1] + places[2], 2 + k[1] + k[2] + places[3]] AS slots,
               [if(isnan(unit_price), 0, unit_price), quantity, 1, 1, 1] AS entries,
               [part FOR part IN range(1, 6) IF entries[part] <> 0 AND slots[part] IS NOT NULL] AS used
        FROM lines LEFT JOIN products USING (stock_code) LEFT JOIN customers USING (customer_id)
        LEFT JOIN invoices USING (invoice_no), sizes
    )
    SELECT stock_code, customer_id, invoice_no, split_name,
           [coalesce(places[part], k[part]) FOR part IN range(1, 4)] AS level_indexes,
           2 + k[1] + k[2] + k[3] AS vector_size, list_select(slots, used) AS slot_indexes,
           list_select(entries, used) AS slot_values
    FROM indexed
"""


def retail_saved_feature_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a feature chain on the training set, save and reload it, and apply it to every dated line."""
    lines = read_table(spark, data_dir, "retail_lines")
    path = generate_scratch_path(spark, "chain")
    fit_chain(PRICE_AND_COUNTRY_STAGES, get_training_lines(lines)).save(spark, path)
    line_cols = ["invoice_no", "stock_code", "country", "split_name"]
    inputs = split_by_cutoff(lines).select(*line_cols, "unit_price", "quantity")
    feature_cols = [
        "filled_price",
        "scaled_cost",
        col("country_index").cast("int"),
        "features",
    ]
    return (
        FeatureChain.load(spark, path)
        .transform(inputs)
        .select(*line_cols, *feature_cols)
    )


RETAIL_SAVED_FEATURE_CHAIN_SQL = f"""
    WITH lines AS {_LINES_WITH_SPLIT_SUBQUERY}, countries AS {_build_category_index_sql("country")}, prices AS (
        SELECT stock_code, avg(unit_price) AS mean_price FROM lines
        WHERE split_name = 'train' AND isfinite(unit_price) GROUP BY stock_code
    ), filled AS (
        SELECT lines.*, if(isfinite(unit_price), unit_price, coalesce(mean_price, 0)) AS filled_price,
               filled_price * coalesce(quantity, 0) AS cost
        FROM lines LEFT JOIN prices USING (stock_code)
    ), fitted AS (
        SELECT avg(cost) AS mean, stddev_samp(cost) AS deviation, count(DISTINCT country) AS k
        FROM filled WHERE split_name = 'train'
    )
    SELECT invoice_no, stock_code, country, split_name, filled_price,
           if(deviation > 0, (cost - mean) / deviation, 0) AS scaled_cost,
           coalesce(place, k)::INT AS country_index,
           [filled_price, scaled_cost] || [(slot = country_index)::DOUBLE FOR slot IN range(k)] AS features
    FROM filled LEFT JOIN countries USING (country), fitted
"""


def score_features(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return each exam record with ``target`` as the label and the other scores and factors as features.

    The encoding is fitted on labelled records only.
    """
    scores = read_table(spark, data_dir, "student_scores")
    factors = get_factor_columns(scores)
    other_score_cols = scores.drop(*factors, target).columns
    label = parse_score(target).cast("double").alias("label")
    parsed = scores.select(
        *factors, label, *[parse_score(name).alias(name) for name in other_score_cols]
    )
    encoding = fit_encoding(
        parsed.filter(isnotnull("label")), factors, other_score_cols
    )
    return encoding.transform(parsed).drop(*other_score_cols)


SCORE_FEATURES_SQL = f"""
    WITH levels AS (
        SELECT factor, list(level ORDER BY n DESC, level) AS levels
        FROM (
            SELECT factor, level, count(*) AS n FROM {SCORES_BY_LEVEL_SUBQUERY}
            WHERE score IS NOT NULL AND level IS NOT NULL GROUP BY ALL
        )
        GROUP BY factor
    ), sittings AS (
        SELECT {FACTORS}, [by_factor[factor] FOR factor IN string_split('{FACTORS}', ', ')] AS known,
               [list_position(known[place], [{FACTORS}][place]) - 1
                FOR place IN range(1, 6)] AS level_indexes,
               [CASE WHEN regexp_full_match(score, ' *[0-9]{{1,3}} *') THEN trim(score)::DOUBLE END
                FOR score IN [math_score, reading_score, writing_score]] AS points
        FROM student_scores, (SELECT map(list(factor), list(levels.levels)) AS by_factor FROM levels)
    )
    SELECT {FACTORS}, points[1] AS label, level_indexes,
           CASE WHEN list_count(level_indexes) = 5 THEN
               [coalesce(points[2], 0), coalesce(points[3], 0)] || flatten([
                   [(slot = level_indexes[place])::DOUBLE FOR slot IN range(len(known[place]) - 1)]
                   FOR place IN range(1, 6)
               ])
           END AS features
    FROM sittings
"""


def retail_line_clusters(
    spark: SparkSession,
    data_dir: str,
    num_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit clusters on the training set and assign each line with finite features to a cluster."""
    lines = read_table(spark, data_dir, "retail_lines")
    model = fit_line_clusters(lines, TRAINING_CUTOFF, num_clusters, seed)
    if model is None:
        return create_literal_df(spark, [], _CLUSTERED_SCHEMA)
    split_col = split_name(col("invoice_date"), TRAINING_CUTOFF).alias("split_name")
    return model.assign(lines).select(split_col, "features", "cluster_id", "centre")


def retail_cluster_costs(
    spark: SparkSession,
    data_dir: str,
    num_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each cluster's size and cost per split, to check that the model generalises to the test set."""
    return cluster_costs(
        retail_line_clusters(spark, data_dir, num_clusters, seed), ["split_name"]
    )


def score_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's observed mean math score and its fitted value from the additive model."""
    cells = compute_cell_moments(read_table(spark, data_dir, "student_scores"))
    return fit_cell_effects(cells, generate_scratch_path(spark, "effects"))


def score_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and per-level effects of the additive math score model."""
    cells = compute_cell_moments(read_table(spark, data_dir, "student_scores"))
    return fit_additive_model(checkpoint(cells)).report()
