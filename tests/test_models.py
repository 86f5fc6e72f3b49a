"""Test feature encoding against MLlib transformers and model fitting against NumPy."""

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import month

from tallyframe.datasets.retail import LINE_SCHEMA
from tallyframe.datasets.tables import read_table
from tallyframe.jobs import models as jobs
from tallyframe.ml import additive, clusters
from tallyframe.ml.encoding import FeatureEncoding, fit_encoding
from tallyframe.ml.features import WeekdayEncoding, prepare_features
from tallyframe.operators.moments import cell_moments
from tallyframe.plans import models
from tallyframe.plans.scores import PARSED_SCORES_SUBQUERY
from tallyframe.sources.csv_files import read_csv
from tests.helpers import assert_rows_equal, collect_rows, collect_sql_rows
from tests.shop import make_sale, write_sales


def test_features_match_mllib_pipeline(spark, sample_dir):
    lines_df = prepare_features(read_table(spark, sample_dir, "retail_lines")).lines
    stages = [
        StringIndexer(inputCol="day_of_week", outputCol="index", handleInvalid="skip"),
        OneHotEncoder(inputCol="index", outputCol="indicators"),
        VectorAssembler(
            inputCols=["unit_price", "quantity", "indicators"], outputCol="vector"
        ),
    ]
    mllib_df = (
        Pipeline(stages=stages)
        .fit(lines_df.filter("split_name = 'train'"))
        .transform(lines_df)
    )
    assert_rows_equal(
        lines_df.select("features").dropna(), mllib_df.select(vector_to_array("vector"))
    )


def test_encoding_multiple_categorical_columns_matches_mllib(spark, sample_dir):
    lines_df = (
        read_table(spark, sample_dir, "retail_lines")
        .dropna()
        .withColumn("month", month("file_date"))
    )
    categorical_cols = ["country", "month"]
    numeric_cols = ["quantity", "unit_price"]
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=["country_index", "month_index"]
        ),
        OneHotEncoder(
            inputCols=["country_index", "month_index"],
            outputCols=["countries", "months"],
        ),
        VectorAssembler(
            inputCols=[*numeric_cols, "countries", "months"], outputCol="vector"
        ),
    ]
    mllib_df = Pipeline(stages=stages).fit(lines_df).transform(lines_df)
    encoded_df = fit_encoding(lines_df, categorical_cols, numeric_cols).transform(
        lines_df
    )
    assert_rows_equal(
        encoded_df.select("features"), mllib_df.select(vector_to_array("vector"))
    )


def test_saved_encoding_transforms_new_rows(spark, table, tmp_path):
    schema = "`a.b` string, only string, x double"
    path = str(tmp_path / "encoding")
    train_df = table(
        schema, [(level, "one", 1.0) for level in ("é", "é", "z", "", None)]
    )
    fit_encoding(train_df, ["a.b", "only"], ["x"]).save(spark, path)
    new_df = table(
        schema,
        [
            ("", "one", math.nan),
            ("z", "one", 2.0),
            ("new", "one", 3.0),
            ("é", None, None),
        ],
    )
    encoded_df = (
        FeatureEncoding.load(spark, path)
        .transform(new_df)
        .select("level_indexes", "features")
    )
    expected = [
        ([1, 0], [0.0, 0.0, 1.0]),
        ([2, 0], [2.0, 0.0, 0.0]),
        ([None, 0], None),
        ([0, None], None),
    ]
    assert_rows_equal(encoded_df, expected)
    assert fit_encoding(train_df, [], []).transform(train_df).first().features == []


def test_encoding_is_fitted_on_training_split_only(table):
    train_rows = [make_sale(1, day=day, cost=1) for day in (5, 5, 4, 1)]
    test_rows = [make_sale(1, day=day, cost=None) for day in (9, 11, 11, 11)]
    lines_df = table(
        LINE_SCHEMA,
        [*train_rows, *test_rows, make_sale(1, day=None, cost=1, delivered=1)],
    )
    prepared = prepare_features(lines_df, cutoff=datetime.datetime(2011, 7, 9))
    assert prepared.encoding.weekdays == ("Tuesday", "Friday", "Monday")
    assert (prepared.train_size, prepared.test_size) == (4, 4)
    test_df = prepared.lines.filter("split_name = 'test'").select(
        "day_of_week", "day_of_week_index", "features"
    )
    assert_rows_equal(
        test_df.distinct(),
        [("Saturday", None, None), ("Monday", 2, [0.0, 1.0, 0.0, 0.0])],
    )


def test_feature_job_saves_reusable_encoding(spark, table, tmp_path):
    write_sales(
        tmp_path / "sales", [make_sale(1, day=day, cost=1) for day in (4, 4, 1, 3, 9)]
    )
    output_dir = tmp_path / "output"
    cutoff = datetime.datetime(2011, 7, 9)
    split_sizes = jobs.export_features(
        spark, str(tmp_path / "sales"), str(output_dir), cutoff=cutoff
    )
    assert_rows_equal(split_sizes, [("train", 4), ("test", 1)])
    assert_rows_equal(
        spark.read.parquet(str(output_dir / jobs.FEATURES_DIR))
        .groupBy("split_name")
        .count(),
        split_sizes,
    )
    encoding = WeekdayEncoding.load(spark, str(output_dir / jobs.ENCODING_DIR))
    assert encoding.weekdays == ("Monday", "Friday", "Sunday")
    encoded_df = encoding.transform(table(LINE_SCHEMA, [make_sale(1, day=8, cost=2.5)]))
    assert encoded_df.first().features == [2.5, 1.0, 0.0, 1.0]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_retail_clusters_converge_with_low_cost(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(models.retail_line_clusters(spark, data_dir))
    finite_prices_sql = (
        "(FROM retail_lines WHERE NOT coalesce(isinf(unit_price), false))"
    )
    features_sql = models.RETAIL_FEATURES_SQL.replace("retail_lines", finite_prices_sql)
    valid_features_sql = (
        f"SELECT split_name, features FROM ({features_sql}) WHERE features IS NOT NULL"
    )
    assert_rows_equal(
        [row[:2] for row in rows], collect_sql_rows(valid_features_sql, data_dir)
    )

    splits, points, labels, assigned_centroids = (
        np.array(values) for values in zip(*rows, strict=True)
    )
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == len(set(labels)) and set(labels) <= set(range(20))
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )

    def compute_sse(group):
        return ((group - group.mean(axis=0)) ** 2).sum()

    is_train = splits == "train"
    next_iteration_sse = sum(
        compute_sse(points[is_train & (labels == cluster)])
        for cluster in set(labels[is_train])
    )
    assert squared_distances[is_train].sum() <= 0.05 * compute_sse(points[is_train])
    assert next_iteration_sse >= 0.98 * squared_distances[is_train].sum()


def test_cluster_costs_sum_squared_distances_for_both_splits(spark, odd_dir):
    squared_distances = defaultdict(list)
    for split, point, cluster, centroid in collect_rows(
        models.retail_line_clusters(spark, odd_dir)
    ):
        squared_distances[split, cluster].append(math.dist(point, centroid) ** 2)
    expected = [
        (*key, len(values), sum(values)) for key, values in squared_distances.items()
    ]
    assert_rows_equal(models.retail_cluster_costs(spark, odd_dir), expected)


def test_empty_input_returns_no_clusters(spark, empty_dir):
    assert models.retail_line_clusters(spark, empty_dir).isEmpty()
    assert models.retail_cluster_costs(spark, empty_dir).isEmpty()


def test_saved_kmeans_model_assigns_clusters_to_new_rows(table, tmp_path):
    train_df = table("features array<double>", [([0.0],)] * 3 + [([4.0],), ([100.0],)])
    clusters.fit_clusters(train_df, 2, seed=1).save(str(tmp_path / "model"))
    new_df = table("features array<double>", [([10.0],), ([90.0],)])
    assigned_df = clusters.assign_clusters(
        new_df, KMeansModel.load(str(tmp_path / "model"))
    )
    assert_rows_equal(
        assigned_df.drop("cluster_id"), [([10.0], [1.0]), ([90.0], [100.0])]
    )


@pytest.mark.parametrize("distinct_points", [1, 3])
def test_each_point_is_a_centroid_when_k_exceeds_point_count(table, distinct_points):
    points_df = table(
        "features array<double>",
        [([float(x), 1.0],) for x in range(distinct_points)] * 2,
    )
    assigned_df = clusters.assign_clusters(
        points_df, clusters.fit_clusters(points_df, 20, seed=1)
    )
    assert_rows_equal(assigned_df.select("centre"), points_df)


def test_kmeans_restarts_while_cost_exceeds_threshold(table):
    rng = random.Random(5)
    points_df = table(
        "features array<double>", [([rng.random(), rng.random()],) for _ in range(60)]
    )

    def compute_training_cost(seed, threshold):
        return clusters.fit_clusters(points_df, 8, seed, threshold).summary.trainingCost

    single_run_costs = [compute_training_cost(seed, threshold=1) for seed in range(8)]
    worst_seed = max(range(4), key=single_run_costs.__getitem__)
    best_of_five = min(single_run_costs[worst_seed : worst_seed + 5])
    assert compute_training_cost(worst_seed, threshold=0) == pytest.approx(best_of_five)
    assert best_of_five < single_run_costs[worst_seed]


def test_kmeans_logs_high_cost_and_non_convergence(table, caplog):
    points_df = table("features array<double>", [([float(x**2)],) for x in range(50)])
    clusters.fit_clusters(points_df, 20, seed=1)
    assert not caplog.messages
    clusters.fit_clusters(points_df, 2, seed=1, max_steps=1, max_starts=2)
    cost_warning, convergence_warning = caplog.messages
    assert (
        "the best of 2 starts leaves" in cost_warning
        and "not settled after 1 steps" in convergence_warning
    )


def fit_least_squares(rows):
    """Fit least squares on the unaggregated rows and return the fitted value per combination of levels."""
    levels = list({pair for *cell, _ in rows for pair in enumerate(cell)})
    design = np.array(
        [
            [1.0] + [cell[factor] == level for factor, level in levels]
            for *cell, _ in rows
        ]
    )
    fitted = (
        design @ np.linalg.lstsq(design, [value for *_, value in rows], rcond=1e-10)[0]
    )
    return {
        tuple(cell): float(value)
        for (*cell, _), value in zip(rows, fitted, strict=True)
    }


def test_score_model_matches_least_squares_fit(spark, data_dir):
    scored_sql = f"{PARSED_SCORES_SUBQUERY} WHERE score IS NOT NULL"
    score_rows = collect_sql_rows(f"FROM {scored_sql}", data_dir)
    fitted = fit_least_squares(score_rows) if score_rows else {}
    cells = collect_sql_rows(
        f"SELECT * EXCLUDE (score), count(*), avg(score) FROM {scored_sql} GROUP BY ALL",
        data_dir,
    )
    model_df = models.score_factor_model(spark, data_dir)
    assert_rows_equal(model_df, [(*cell, fitted[cell[:5]]) for cell in cells])

    report = collect_rows(models.score_factor_effects(spark, data_dir))
    effects = {(factor, level): effect for factor, level, effect, _ in report}
    for cell, value in fitted.items():
        prediction = report[0][3] + sum(
            effects[key] for key in zip(model_df.columns, cell, strict=False)
        )
        assert prediction == pytest.approx(value)


def test_iterative_solver_matches_direct_solver(table):
    rng = random.Random(4)
    rows = [
        (rng.choice(["x", "", None]), rng.randrange(3), rng.gauss(50, 9))
        for _ in range(400)
    ]
    cells_df = cell_moments(table("a string, b int, y double", rows), ["a", "b"], "y")
    iterative_model = additive.fit_additive_model(cells_df, max_direct_levels=0)
    assert_rows_equal(
        iterative_model.report(), additive.fit_additive_model(cells_df).report()
    )
    expected = [(*cell, fitted) for cell, fitted in fit_least_squares(rows).items()]
    assert_rows_equal(iterative_model.predict(cells_df.select("a", "b")), expected)


def test_fits_sparse_design_above_direct_solver_limit(table):
    rng = random.Random(8)
    pupils = range(additive.MAX_DIRECT_LEVELS + 100)
    rows = [
        (pupil, exam, rng.gauss(50, 9))
        for pupil in pupils
        for exam in rng.sample(range(5), 2)
    ]
    cells_df = cell_moments(
        table("pupil int, exam int, y double", rows), ["pupil", "exam"], "y"
    )
    predictions_df = additive.fit_additive_model(cells_df).predict(
        cells_df.select("pupil", "exam")
    )
    assert_rows_equal(
        predictions_df,
        [(*cell, fitted) for cell, fitted in fit_least_squares(rows).items()],
    )
    with pytest.raises(RuntimeError, match="within 1 steps"):
        additive.fit_additive_model(cells_df, max_steps=1)


@pytest.mark.parametrize("max_direct_levels", [0, 10])
def test_collinear_factors_give_unique_predictions(table, max_direct_levels):
    rows = [("x", "p", 1.0), ("x", "p", 3.0), ("y", "q", 10.0)]
    cells_df = cell_moments(
        table("a string, b string, y double", rows), ["a", "b"], "y"
    )
    predictions_df = additive.fit_additive_model(cells_df, max_direct_levels).predict(
        cells_df.select("a", "b")
    )
    assert_rows_equal(predictions_df, [("x", "p", 2.0), ("y", "q", 10.0)])


def test_model_job_exports_effects_and_fitted_values(spark, tmp_path):
    (tmp_path / "scores.csv").write_text(
        "a,b,math score\nx,p,10\nx,q,20\ny,p,30\ny,q,60\n"
    )
    jobs.export_factor_model(
        spark, str(tmp_path / "scores.csv"), str(tmp_path / "model")
    )

    def read_report(subdir, schema):
        return read_csv(spark, str(tmp_path / "model" / subdir), schema)

    assert_rows_equal(
        read_report(
            jobs.EFFECTS_DIR,
            "factor string, level string, effect double, constant double",
        ),
        [
            ("a", "x", -15.0, 30.0),
            ("a", "y", 15.0, 30.0),
            ("b", "p", -10.0, 30.0),
            ("b", "q", 10.0, 30.0),
        ],
    )
    fitted_df = read_report(
        jobs.FITTED_DIR, "a string, b string, n int, observed double, fitted double"
    )
    assert_rows_equal(
        fitted_df.select("observed", "fitted"),
        [(10.0, 5.0), (20.0, 25.0), (30.0, 35.0), (60.0, 55.0)],
    )
