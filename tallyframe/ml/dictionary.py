"""Dictionary encoding for categorical columns, stored as a table to support arbitrarily high cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import column
from tallyframe.operators.joins import join_tables
from tallyframe.operators.ranking import BEFORE, with_positions
from tallyframe.operators.sizing import SizedDataFrame, estimate_row_bytes
from tallyframe.storage import materialize


@dataclass(frozen=True)
class LevelDictionary:
    """A lookup table that maps the levels of categorical columns, as strings, to zero-based indexes.

    Attributes:
        entries: ``category`` (its position in ``level_counts``), ``level`` and ``level_index``.
        level_counts: The number of levels in each category.
        sizes: The measured size in bytes of each category's entries.
    """

    entries: DataFrame
    level_counts: Mapping[str, int]
    sizes: Mapping[str, int]

    def with_indexes(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add an index column per category, as named in ``output_cols``. Null and unseen levels map to null.

        Small lookup tables are broadcast. Larger ones use a shuffle join that spreads skewed keys, including
        null and unseen levels, across many tasks.
        """
        join_keys = {category: f"_level_{i}" for i, category in enumerate(output_cols)}
        indexed_df = source_df = df.withColumns(
            {join_keys[name]: column(name).cast("string") for name in output_cols}
        )
        for category, key in join_keys.items():
            lookup = self._entries_of(category, key, f"{key}_index")
            indexed_df = join_tables(
                indexed_df, lookup, [key], "left", right_is_unique=True, probe=source_df
            ).drop(key)
        index_cols = {
            output_cols[category]: f"{key}_index" for category, key in join_keys.items()
        }
        result_df = indexed_df.withColumns(
            {name: col(index_col) for name, index_col in index_cols.items()}
        )
        return result_df.drop(*index_cols.values())

    def with_levels(
        self, df: DataFrame, category: str, index_col: str, output_col: str
    ) -> DataFrame:
        """Decode ``index_col`` into the levels of ``category`` as ``output_col``. Unknown indexes map to null."""
        lookup = self._entries_of(category, "_level", "_index")
        joined_df = join_tables(
            df, lookup, {index_col: "_index"}, "left", right_is_unique=True
        )
        return joined_df.withColumn(output_col, col("_level")).drop("_level", "_index")

    def _entries_of(
        self, category: str, level_col: str, index_col: str
    ) -> SizedDataFrame:
        lookup_df = self.entries.filter(
            col("category") == list(self.level_counts).index(category)
        )
        return SizedDataFrame(
            lookup_df.select("level", "level_index").toDF(level_col, index_col),
            self.sizes[category],
        )


def fit_dictionary(
    train_df: DataFrame, categorical_cols: Sequence[str]
) -> LevelDictionary:
    """Index each category's levels by descending frequency, breaking ties by code point. Nulls are excluded.

    All categories are counted in one pass. Levels are ranked across partitions and materialized, and are never
    collected to the driver.
    """
    names = list(dict.fromkeys(categorical_cols))
    levels = array(*[column(name).cast("string") for name in names]).cast(
        "array<string>"
    )
    unpivoted_df = train_df.select(
        posexplode(levels).alias("category", "level")
    ).dropna()
    counts_df = unpivoted_df.groupBy("category", "level").count()
    ranked_df = with_positions(
        counts_df, ["category"], [desc("count"), asc("level")], lit(1)
    )
    entries_df = ranked_df.select("category", "level", col(BEFORE).alias("level_index"))

    observation = Observation()
    row_bytes = estimate_row_bytes(entries_df.schema)
    category_sizes = [when(col("category") == i, row_bytes) for i in range(len(names))]
    totals = array(
        *[array(count(size), zeroifnull(F.sum(size))) for size in category_sizes]
    )
    materialized_df = materialize(
        entries_df.observe(observation, count("*"), totals.alias("totals")), "levels"
    )
    metrics = dict(zip(names, observation.get["totals"], strict=True))
    return LevelDictionary(
        materialized_df,
        {name: metrics[name][0] for name in names},
        {name: metrics[name][1] for name in names},
    )
