"""Tests for high-cardinality category dictionaries, sparse vectors and feature chains."""

import math
import shutil
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, stddev_samp, when

from tallyframe.datasets.tables import read_table
from tallyframe.jobs import models as jobs
from tallyframe.ml.chain import FeatureChain, fit_chain
from tallyframe.ml.dictionary import fit_dictionary
from tallyframe.ml.encoding import FeatureEncoding, fit_encoding
from tallyframe.ml.persistence import load_model, save_model
from tallyframe.ml.stages import (
    Assemble,
    Derive,
    FillByGroupMean,
    IndexLevels,
    Standardize,
)
from tallyframe.ml.vectors import OneHot, dense_vector, sparse_vector, to_mllib
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.shop import july_date, make_sale, write_sales

SCHEMA = "shop string, price double"
TRAIN_ROWS = [
    ("a", 1.0),
    ("a", 3.0),
    ("a", None),
    ("", 10.0),
    (None, 4.0),
    ("b", math.inf),
]
TEST_ROWS = [("a", math.nan), ("b", None), (None, None), ("new", 100.0), ("", 2.0)]


@dataclass(frozen=True)
class CapModel:
    """Model fitted by ``CapEstimator`` that caps a column at each shop's training maximum."""

    column: str
    caps: DataFrame

    def transform(self, df):
        joined_df = df.join(self.caps, "shop", "left")
        return joined_df.withColumn(self.column, least(self.column, "cap")).drop("cap")


class CapEstimator:
    """A user-defined estimator stage."""

    def fit(self, train_df):
        return CapModel(
            "filled", train_df.groupBy("shop").agg(F.max("filled").alias("cap"))
        )


class CustomSettings(NamedTuple):
    """A user-defined record holding values with no native JSON type."""

    values: list
    matrix: np.ndarray


def test_indexing_100000_levels_matches_mllib_without_collecting(
    spark, large_table_plans, monkeypatch
):
    level = when(col("id") < 130_000, col("id") % 100_000).otherwise(77)
    df = spark.range(200_000).select(level.alias("level"))
    expected = StringIndexer(inputCol="level", outputCol="index").fit(df).labelsArray[0]
    with monkeypatch.context() as patch:
        for method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(df), method, None)
        dictionary = fit_dictionary(df, ["level"])
        indexed_df = dictionary.with_indexes(df, {"level": "index"})
    assert dictionary.level_counts == {
        "level": 100_000
    } and "SortMergeJoin" in get_physical_plan(indexed_df)
    actual = indexed_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(actual) == 200_000 and actual["task"].value_counts().max() < 66_000
    assert [expected[index] for index in actual["index"]] == actual["level"].astype(
        str
    ).tolist()


def test_indexes_decode_to_original_levels(table):
    dictionary = fit_dictionary(table(SCHEMA, TRAIN_ROWS), ["price", "shop"])
    decoded_df = dictionary.with_levels(
        table("index int", [(0,), (1,), (3,), (None,)]), "shop", "index", "shop"
    )
    assert_rows_equal(decoded_df, [(0, "a"), (1, ""), (3, None), (None, None)])


def test_sparse_vectors_match_mllib_and_store_only_nonzeros(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "retail_lines").fillna(
        0, list(jobs.SPARSE_NUMERIC_COLUMNS)
    )
    train_df = jobs.get_training_lines(lines_df)
    categorical_cols = list(jobs.SPARSE_CATEGORICAL_COLUMNS)
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=["i", "j", "k"], handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=["i", "j", "k"], outputCols=["x", "y", "z"]),
        VectorAssembler(
            inputCols=[*jobs.SPARSE_NUMERIC_COLUMNS, "x", "y", "z"], outputCol="vector"
        ),
    ]
    encoded_df = fit_encoding(
        train_df, categorical_cols, jobs.SPARSE_NUMERIC_COLUMNS
    ).transform_sparse(lines_df)
    comparison_df = Pipeline(stages=stages).fit(train_df).transform(encoded_df)
    for actual, converted, expected in comparison_df.select(
        "features", to_mllib(col("features")), "vector"
    ).collect():
        assert (
            converted == expected
            and actual.size > 500
            and len(actual.indexes) == expected.numNonzeros() <= 5
        )


@pytest.mark.parametrize("slots", [0, 3, 100])
def test_dense_and_sparse_vectors_are_equivalent(table, slots):
    df = table(
        "x double, index bigint",
        [(-0.0, 0), (math.nan, 2), (None, slots), (-math.inf, 1)],
    )
    components = [col("x")], [OneHot(col("index"), slots), OneHot(lit(1), 2)]
    expected = [
        ([x, *(float(slot == index) for slot in range(slots)), 0.0, 1.0],)
        for x, index in [(0.0, 0), (0.0, 2), (0.0, slots), (-math.inf, 1)]
    ]
    assert_rows_equal(df.select(dense_vector(*components)), expected)
    assert_rows_equal(
        df.select(vector_to_array(to_mllib(sparse_vector(*components)))), expected
    )
    assert_rows_equal(
        df.select(sparse_vector([], [OneHot(lit(None), 4)])).distinct(),
        [((4, [], []),)],
    )


def test_custom_chain_output_is_unchanged_after_save_and_move(
    spark, table, large_table_plans, tmp_path
):
    table(SCHEMA, TRAIN_ROWS).write.parquet(str(tmp_path / "training"))
    stages = [
        FillByGroupMean("price", "shop", "filled", default=-2.0),
        CapEstimator(),
        FeatureChain([Derive({"doubled": "2 * filled"})]),
        Standardize("doubled", "scaled"),
        IndexLevels({"shop": "index"}),
        Assemble(["filled", "scaled"], ["index"], sparse=True),
    ]
    chain = fit_chain(stages, spark.read.parquet(str(tmp_path / "training")))
    test_df = table(SCHEMA, TEST_ROWS)
    original_rows = collect_rows(chain.transform(test_df))
    chain.save(spark, str(tmp_path / "saved"))
    shutil.rmtree(tmp_path / "training")
    moved_path = str((tmp_path / "saved").rename(tmp_path / "moved"))

    result_df = FeatureChain.load(spark, moved_path, [CapModel]).transform(test_df)
    assert_rows_equal(result_df, original_rows)
    filled_and_slots = [(2.0, [2]), (-2.0, [4]), (-2.0, []), (100.0, []), (2.0, [3])]
    expected = [
        ((5, [0, 1, *slot], [x, (x - 3) / 4, *[1.0] * len(slot)]),)
        for x, slot in filled_and_slots
    ]
    assert_rows_equal(result_df.select("features"), expected)
    with pytest.raises(ValueError, match="needs the class Caps"):
        FeatureChain.load(spark, moved_path)
    with pytest.raises(FileExistsError):
        chain.save(spark, moved_path)


@pytest.mark.parametrize("training", [[], [("a", 5.0)], [("a", 5.0)] * 3])
def test_standardize_returns_zero_without_training_variance(table, training):
    chain = fit_chain([Standardize("price", "price")], table(SCHEMA, training))
    assert_rows_equal(
        chain.transform(table(SCHEMA, [("a", 9.0), ("b", None)])),
        [("a", 0.0), ("b", None)],
    )


def test_standardize_treats_rounding_error_as_zero_variance(spark):
    train_df = spark.range(0, 77, numPartitions=7).select(
        (col("id") * 0 + 0.1).alias("price")
    )
    assert train_df.agg(stddev_samp("price")).first()[0] > 0
    scaled_df = fit_chain([Standardize("price", "price")], train_df).transform(train_df)
    assert_rows_equal(scaled_df, [(0.0,)] * 77)


def test_chain_fits_and_saves_mllib_stages(spark, table, tmp_path):
    stages = [
        FillByGroupMean("price", "shop", "filled"),
        StringIndexer(inputCol="shop", outputCol="index", handleInvalid="keep"),
        Derive({"shifted": "index + 10"}),
        VectorAssembler(inputCols=["filled", "shifted"], outputCol="vector"),
    ]
    path = str(tmp_path / "chain")
    fit_chain(stages, table(SCHEMA, TRAIN_ROWS)).save(spark, path)
    result_df = FeatureChain.load(spark, path).transform(table(SCHEMA, TEST_ROWS))
    expected = [[2.0, 10.0], [0.0, 12.0], [0.0, 13.0], [100.0, 13.0], [2.0, 11.0]]
    assert_rows_equal(
        result_df.select(vector_to_array("vector")), [(vector,) for vector in expected]
    )


def test_datetimes_decimals_arrays_and_named_tuples_round_trip(spark, tmp_path):
    values = [
        july_date(1),
        jobs.TRAINING_CUTOFF,
        Decimal("0.10"),
        {july_date(2): math.inf},
        np.int64(3),
    ]
    matrix = np.arange(6, dtype=np.float32).reshape(2, 3) / 7
    save_model(spark, CustomSettings(values, matrix), str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"), [CustomSettings])
    assert (
        loaded.values == values
        and loaded.matrix.dtype == np.float32
        and (loaded.matrix == matrix).all()
    )
    with pytest.raises(TypeError, match="cannot save a ndarray"):
        save_model(
            spark, CustomSettings([], matrix.astype(object)), str(tmp_path / "pickled")
        )


def test_invalid_chains_raise_descriptive_errors(spark, table, tmp_path):
    with pytest.raises(ValueError, match="'shop' was not made by an IndexLevels"):
        fit_chain([Assemble([], ["shop"])], table(SCHEMA, TRAIN_ROWS))
    with pytest.raises(TypeError, match="cannot save a LearnCaps"):
        FeatureChain([CapEstimator()]).save(spark, str(tmp_path / "chain"))
    assert not (tmp_path / "chain").exists()


def test_feature_jobs_save_and_apply_models_on_sales_files(spark, tmp_path):
    write_sales(
        tmp_path / "sales",
        [
            make_sale(1, 1, 2),
            make_sale(2, 2, 4),
            make_sale(2, 3, None),
            make_sale(3, 20, 9),
        ],
    )
    sales_dir, sparse_dir, chain_dir, features_dir = (
        str(tmp_path / name) for name in ("sales", "sparse", "chain", "rows")
    )
    cutoff = jobs.TRAINING_CUTOFF.replace(day=10)

    level_counts = jobs.export_sparse_features(
        spark, sales_dir, sparse_dir, categories=["customer_id"], cutoff=cutoff
    )
    assert_rows_equal(level_counts, [("customer_id", 2)])
    stored_df = spark.read.parquet(f"{sparse_dir}/{jobs.FEATURES_DIR}").select(
        "split_name", "features.indexes"
    )
    assert_rows_equal(
        stored_df,
        [
            ("train", [0, 1, 3]),
            ("train", [0, 1, 2]),
            ("train", [1, 2]),
            ("test", [0, 1]),
        ],
    )
    encoding = FeatureEncoding.load(spark, f"{sparse_dir}/{jobs.ENCODING_DIR}")
    assert encoding.numbers == list(jobs.SPARSE_NUMERIC_COLUMNS)

    jobs.learn_feature_chain(spark, sales_dir, chain_dir, cutoff=cutoff)
    jobs.apply_feature_chain(spark, sales_dir, features_dir, model=chain_dir)
    expected = [([price, price - 3, 1.0],) for price in (2.0, 4.0, 3.0, 9.0)]
    assert_rows_equal(spark.read.parquet(features_dir).select("features"), expected)
