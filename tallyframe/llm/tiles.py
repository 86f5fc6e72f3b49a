"""Partition the cells of a similarity join into tiles, each of which is a task of bounded size.

A *cell* is a group of sets that is searched for similar pairs. Its rows have ``cell``, the ``DOCUMENT_KEYS``
columns, ``n_shingles``, and ``rest``, an upper bound on the set's overlaps within the cell. A large cell is
split into *parts*, and a *tile* is one part or a pair of parts. Tile rows have the ``TILE_KEYS`` columns, plus
each set's own ``part`` and a ``label``; sets with the same label are not compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyframe.llm.count_tree import meets_jaccard_threshold
from tallyframe.llm.tasks import store

DOCUMENT_KEYS = ["doc_id", "text_hash"]
TILE_KEYS = ["cell", "low_part", "high_part"]

# Minimum weight of a set; smaller sets are weighted as if they had this many shingles.
_TYPICAL_SHINGLE_COUNT = 512
# Sizes within about this ratio of each other fall into the same logarithmic bucket.
_CLASS_RATIO = 1.01


def build_initial_tiles(cells: DataFrame, docs_per_part: int) -> DataFrame:
    """Build tiles with each set in only one of its cells. Large cells are hashed twice to connect their parts."""
    members = cells.groupBy(*DOCUMENT_KEYS, "n_shingles").agg(
        F.min("cell").alias("cell"), F.max("rest").alias("rest")
    )
    num_parts = ceil(F.sum(_weight()) / (docs_per_part * _TYPICAL_SHINGLE_COUNT))
    cell_sizes = members.groupBy("cell").agg(
        num_parts.alias("parts"), count("*").alias("sets")
    )
    part_id = col("deal") * col("parts") + pmod(
        xxhash64("doc_id", "deal"), col("parts")
    )
    return (
        members.join(store(cell_sizes.filter("sets > 1"), "cell_sizes"), "cell")
        .withColumn("deal", explode(sequence(lit(0), least(col("parts") - 1, lit(1)))))
        .withColumns(
            {
                "label": col("doc_id"),
                "part": part_id,
                "low_part": part_id,
                "high_part": part_id,
            }
        )
    )


def build_candidate_tiles(
    members: DataFrame, docs_per_part: int, threshold: Fraction
) -> DataFrame:
    """Build tiles covering every pair of sets in a cell that have different labels and may reach ``threshold``.

    The parts form the top level of the cell's R-tree. Sets are packed by label, if that label alone fills a
    part, then by size and overlap bound. This avoids pairwise comparisons within a large, already connected
    component, and among the many sets that fall just short of matching it.
    """
    part_weight = docs_per_part * _TYPICAL_SHINGLE_COUNT
    label_weight = col("bulk")
    label_weights = members.groupBy("cell", "label").agg(F.sum(_weight()).alias("bulk"))
    group_key = struct(
        zeroifnull(label_weight).alias("bulk"),
        when(label_weight > 0, col("label")).alias("label"),
    )
    size_buckets = [
        floor(log(_CLASS_RATIO, name)).alias(name) for name in ("n_shingles", "rest")
    ]
    weighted_df = members.join(
        store(label_weights.filter(label_weight > part_weight), "large_labels"),
        ["cell", "label"],
        "left",
    )
    bucketed_df = weighted_df.withColumn(
        "slab", struct(group_key.alias("group"), *size_buckets)
    )
    slabs = _build_slabs(bucketed_df)
    weight_offset = col("before") + pmod(xxhash64(*DOCUMENT_KEYS), col("weight"))
    return (
        bucketed_df.join(
            slabs.select("cell", "slab", "before", "weight"), ["cell", "slab"]
        )
        .withColumn("part", floor(weight_offset / part_weight))
        .join(
            _find_candidate_part_pairs(slabs, part_weight, threshold), ["cell", "part"]
        )
    )


def _weight() -> Column:
    return greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT))


def _bounding_box_aggregates(min_label_col: str, max_label_col: str) -> list[Column]:
    return [
        F.min("n_shingles").alias("n_shingles"),
        F.max("rest").alias("rest"),
        F.min(min_label_col).alias("lowest_label"),
        F.max(max_label_col).alias("highest_label"),
    ]


def _build_slabs(bucketed_df: DataFrame) -> DataFrame:
    """Compute the bounding box, ``weight`` and preceding cumulative weight (``before``) of each bucket in a cell."""
    cell_window = Window.partitionBy("cell")
    slabs = bucketed_df.groupBy("cell", "slab").agg(
        F.sum(_weight()).alias("weight"), *_bounding_box_aggregates("label", "label")
    )
    is_largest = (col("slab.group.bulk") > 0) & (
        col("slab.group") == F.max("slab.group").over(cell_window)
    )
    preceding_weight = F.sum("weight").over(cell_window.orderBy("slab")) - col("weight")
    return store(
        slabs.withColumns({"before": preceding_weight, "in_largest_group": is_largest}),
        "slabs",
    )


def _find_candidate_part_pairs(
    slabs: DataFrame, part_weight: int, threshold: Fraction
) -> DataFrame:
    """Return the part pairs whose bounding boxes allow a match, with one row per distinct ``part`` in a pair."""
    first_offset = col("before")
    last_offset = col("before") + col("weight") - 1
    part_ids = sequence(
        floor(first_offset / part_weight), floor(last_offset / part_weight)
    )
    bounding_boxes = (
        slabs.withColumn("part", explode(part_ids))
        .groupBy("cell", "part")
        .agg(
            *_bounding_box_aggregates("lowest_label", "highest_label"),
            bool_and("in_largest_group").alias("in_largest_group")
        )
    )
    low, high = col("low"), col("high")
    # The largest group sorts last in its cell, so its parts are never the lower side of a pair.
    low_boxes = bounding_boxes.filter("NOT in_largest_group").select(
        "cell", struct("*").alias("low")
    )
    max_overlap = least(low["rest"], high["rest"])
    size_sum = low["n_shingles"] + high["n_shingles"]
    tiles = (
        low_boxes.join(bounding_boxes.select("cell", struct("*").alias("high")), "cell")
        .filter(
            (low["part"] <= high["part"])
            & meets_jaccard_threshold(max_overlap, size_sum, threshold)
        )
        .filter(
            "low.lowest_label < high.highest_label OR high.lowest_label < low.highest_label"
        )
        .select("cell", low["part"].alias("low_part"), high["part"].alias("high_part"))
    )
    return store(
        tiles.withColumn(
            "part", explode(array_distinct(array("low_part", "high_part")))
        ),
        "tiles",
    )
