"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Documents with identical words are deduplicated by SHA-256 digest to one representative.
2. Prefix filtering groups sets that share one of their rarest shingles into a *cell*. Every similar pair
   shares at least one cell.
3. Cells are split into *tiles* of bounded weight. Within a tile, an R-tree join on the count vectors prunes
   pairs whose overlap upper bound is too low. No text is shuffled up to this point.
4. Texts are fetched only for the remaining candidate pairs, which are verified against the full sets.

Shingle hashes are used only in steps 2 and 3, where a collision adds work but does not affect the result. Set
sizes and overlaps are computed from the words themselves.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyframe.llm.arrays import lengths_to_bounds, from_binary, ranges, to_binary
from tallyframe.llm.bloom import split_by_bloom_filter
from tallyframe.llm.components import connected_components
from tallyframe.llm.count_tree import CountTree, meets_jaccard_threshold
from tallyframe.llm.shingles import (
    decode_count_matrix,
    profile_shingle_sets,
    shingle_sets,
)
from tallyframe.llm.tasks import Batches, map_groups, store
from tallyframe.llm.tiles import (
    DOCUMENT_KEYS,
    TILE_KEYS,
    build_candidate_tiles,
    build_initial_tiles,
)

# Approximate number of documents on each side of a tile. Tiles of long documents hold fewer.
DOCUMENTS_PER_TILE = 1024

_CANDIDATE_SCHEMA = (
    "cell bigint, low_part bigint, high_part bigint, doc_id bigint, text_hash bigint, "
    "label bigint, slot bigint, partners binary"
)
_EDGE_SCHEMA = "left_id bigint, right_id bigint, similarity double"


class JaccardJoinResult(NamedTuple):
    """The similarity edges between distinct shingle sets, and the mapping from documents to those sets."""

    # ``left_id``, ``right_id`` and ``similarity``. Both ids are representatives, and ``left_id`` < ``right_id``.
    links: DataFrame
    # ``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with the same non-empty set.
    members: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> JaccardJoinResult:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    A group of n near-duplicates produces O(n^2) edges; ``jaccard_components`` avoids materialising them all.
    See that function for the handling of nulls, duplicate ids and other edge cases.
    """
    search = _SimilaritySearch(docs, shingle_words, threshold, tile_documents)
    tiles = build_candidate_tiles(
        search.cells.withColumn("label", col("doc_id")),
        tile_documents,
        search.threshold,
    )
    edges = store(search.links(tiles, spanning=False).distinct(), "all_links")
    # Different texts can still have identical shingle sets, e.g. when a phrase is repeated one extra time.
    duplicates = (
        edges.filter("similarity = 1")
        .groupBy(col("right_id").alias("twin"))
        .agg(F.min("left_id"))
    )
    duplicates = store(duplicates.toDF("twin", "first_twin"), "twins")
    for id_col in ("left_id", "right_id"):
        edges = edges.join(duplicates, col(id_col) == col("twin"), "left_anti")
    sets = search.sets.join(duplicates, col("representative_id") == col("twin"), "left")
    canonical_ids = sets.select(
        "digest", coalesce("first_twin", "representative_id").alias("representative_id")
    )
    members = search.profiles.join(canonical_ids, "digest", "left")
    representative = when(
        col("doc_id").isNotNull(), coalesce("representative_id", "doc_id")
    )
    members = members.select(
        "doc_id", "n_shingles", representative.alias("representative_id")
    )
    return JaccardJoinResult(edges, members)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    A shingle set holds the distinct runs of ``shingle_words`` whitespace-separated words, with A-Z
    lowercased; a shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is
    at least ``threshold``. A first pass connects most near-duplicates at linear cost. The second pass is
    exhaustive but skips pairs that are already connected.

    A text that is null or has no words has an empty set and no edges. A row with a null id also has no edges,
    and its component is null. Rows that share an id form one node, and all of them are returned. Other
    columns are ignored, texts are never truncated, and an empty corpus returns no rows.
    """
    search = _SimilaritySearch(docs, shingle_words, threshold, tile_documents)
    labelled = _with_component_labels(search.profiles, search.components())
    return labelled.select("doc_id", "n_shingles", col("label").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> DataFrame:
    """Keep only the smallest id in each component from ``jaccard_components``, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    search = _SimilaritySearch(docs, shingle_words, threshold, tile_documents)
    ids_to_drop = search.components().select(col("node").alias("doc_id"))
    duplicate_ids = store(
        search.profiles.groupBy("doc_id").count().filter("count > 1").drop("count"),
        "repeated_ids",
    )
    key = xxhash64(col("doc_id").cast("bigint"))
    candidates, unaffected = split_by_bloom_filter(
        docs, key, ids_to_drop.union(duplicate_ids).select(key)
    )
    return unaffected.unionByName(
        candidates.join(ids_to_drop, "doc_id", "left_anti").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", coalesce("component", "doc_id")).drop("component")


class _SimilaritySearch:
    """Materialises the profiles, distinct sets and cells of a corpus and runs similarity joins on them."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, tile_documents: int
    ):
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        if shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold lies above 0 and up to 1"
            )
        self.width = shingle_words
        self.tile_documents = tile_documents
        self.texts = docs.select(
            col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
        )
        self.profiles = profile_shingle_sets(self.texts, self.width, self.threshold)
        self.sets = self._distinct_sets()
        self.cells = self._cells()

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every document except the smallest id in each component."""
        tiles = build_initial_tiles(self.cells, self.tile_documents)
        first_pass = connected_components(
            self.links(tiles, spanning=True).drop("similarity")
        )
        tiles = build_candidate_tiles(
            _with_component_labels(self.cells, first_pass),
            self.tile_documents,
            self.threshold,
        )
        remaining_edges = self.links(tiles, spanning=True).drop("similarity")
        duplicated_sets = self.sets.filter("copies > 1").select(
            "digest", "representative_id"
        )
        duplicate_edges = self.profiles.join(duplicated_sets, "digest").select(
            "doc_id", "representative_id"
        )
        return connected_components(
            first_pass.union(remaining_edges).union(duplicate_edges)
        )

    def links(self, tiles: DataFrame, *, spanning: bool) -> DataFrame:
        """Return the verified edges between labels in each tile, or only a spanning forest if ``spanning``."""
        points = tiles.select(*TILE_KEYS, "part", *DOCUMENT_KEYS, "label", "rest").join(
            self.sets.select(
                col("representative_id").alias("doc_id"), "text_hash", "counts"
            ),
            DOCUMENT_KEYS,
        )
        filtered = map_groups(
            points, TILE_KEYS, partial(_filter_tile, self.threshold), _CANDIDATE_SCHEMA
        )
        candidates = store(filtered, "survivors")
        verify = partial(_verify_tile, self.width, self.threshold, spanning)
        return map_groups(
            candidates.join(self._texts_of(candidates), DOCUMENT_KEYS),
            TILE_KEYS,
            verify,
            _EDGE_SCHEMA,
        )

    def _texts_of(self, candidates: DataFrame) -> DataFrame:
        """Return the deduplicated texts of ``candidates``, plus any Bloom filter false positives."""
        key = xxhash64(*DOCUMENT_KEYS)
        return split_by_bloom_filter(self.texts, key, candidates.select(key))[
            0
        ].dropDuplicates(DOCUMENT_KEYS)

    def _distinct_sets(self) -> DataFrame:
        representative = F.min(
            struct(col("doc_id").alias("representative_id"), "text_hash", "counts")
        )
        valid_profiles = self.profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        sets = valid_profiles.groupBy("digest").agg(
            representative.alias("first"), count("*").alias("copies")
        )
        return store(sets.select("digest", "first.*", "copies"), "distinct_sets")

    def _cells(self) -> DataFrame:
        """Return one row per ``cell`` and set, with the set's keys, size and overlap upper bound ``rest``.

        A shingle's cell id is the smallest document id with that shingle in its prefix, so the many shingles
        shared by a group of near-duplicates collapse into a few cells. Two sets have no overlap before their
        first common shingle, so in that shingle's cell their overlap is at most the suffix length ``rest``.
        """
        representatives = self.sets.select(
            col("representative_id").alias("doc_id"), "text_hash"
        )
        postings = self.profiles.join(
            representatives, DOCUMENT_KEYS, "left_semi"
        ).select(
            *DOCUMENT_KEYS, "n_shingles", posexplode("rarest").alias("rank", "shingle")
        )
        id_ranges = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("cell"), F.max("doc_id").alias("last")
        )
        shared_shingles = store(
            id_ranges.filter("cell < last").drop("last"), "shared_shingles"
        )
        cells = (
            postings.join(shared_shingles, "shingle")
            .groupBy("cell", *DOCUMENT_KEYS, "n_shingles")
            .agg(F.max(col("n_shingles") - col("rank")).alias("rest"))
        )
        return store(cells, "cells")


def _filter_tile(threshold: Fraction, batches: Batches) -> Batches:
    """Run the R-tree join on a tile and yield each candidate set with an adjacency bitmap indexed by ``slot``."""
    tile = pa.concat_batches(list(batches))
    counts = decode_count_matrix(tile["counts"])
    max_overlaps = tile["rest"].to_numpy()
    labels = tile["label"].to_numpy()
    parts = sorted({tile["low_part"][0].as_py(), tile["high_part"][0].as_py()})
    sides = [np.flatnonzero(tile["part"].to_numpy() == part) for part in parts]
    if not all(map(len, sides)):
        return
    trees = [
        CountTree(counts[side], max_overlaps[side], labels[side]) for side in sides
    ]
    left, right = trees[0].join(trees[-1], threshold)
    if not len(left):
        return
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[sides[0][left], sides[-1][right]] = True
    adjacency |= adjacency.T
    candidates = np.flatnonzero(adjacency.any(axis=1))
    bitmaps = np.packbits(adjacency[candidates][:, candidates], axis=1)
    yield (
        tile.select([*TILE_KEYS, *DOCUMENT_KEYS, "label"])
        .take(candidates)
        .append_column("slot", pa.array(np.arange(len(candidates))))
        .append_column(
            "partners",
            to_binary(
                bitmaps.ravel(), np.arange(len(candidates) + 1) * bitmaps.shape[1]
            ),
        )
    )


def _verify_tile(
    width: int, threshold: Fraction, spanning: bool, batches: Batches
) -> Batches:
    """Verify a tile's candidate pairs by exact overlap, starting with the sets that have the most candidates."""
    tile = pa.concat_batches(list(batches))
    tile = tile.take(np.argsort(tile["slot"].to_numpy()))
    codes, bounds = shingle_sets(tile, width)
    sizes = np.diff(bounds)
    in_set = np.zeros(codes.max() + 1, bool)
    bitmaps = from_binary(tile["partners"], np.uint8)[0].reshape(len(tile), -1)
    pending_pairs = np.unpackbits(bitmaps, axis=1, count=len(tile)).view(bool)
    labels, edges = tile["label"].to_numpy(), []
    components = labels.copy()
    for slot in np.argsort(-pending_pairs.sum(axis=1), kind="stable"):
        candidates = np.flatnonzero(
            pending_pairs[slot] & (components != components[slot])
        )
        if not len(candidates):
            continue
        pending_pairs[candidates, slot] = False
        probe_set = codes[bounds[slot] : bounds[slot + 1]]
        code_indices = ranges(bounds[candidates], sizes[candidates])
        in_set[probe_set] = True
        overlaps = np.add.reduceat(
            in_set[codes[code_indices]],
            lengths_to_bounds(sizes[candidates])[:-1],
            dtype=np.int64,
        )
        in_set[probe_set] = False
        size_sums = sizes[candidates] + sizes[slot]
        is_match = meets_jaccard_threshold(overlaps, size_sums, threshold)
        if spanning:
            to_merge = np.append(components[candidates[is_match]], components[slot])
            components[np.isin(components, to_merge)] = to_merge.min()
        else:
            match_ids = labels[candidates[is_match]]
            probe_id = labels[slot]
            edges.append(
                (
                    np.minimum(match_ids, probe_id),
                    np.maximum(match_ids, probe_id),
                    (overlaps / (size_sums - overlaps))[is_match],
                )
            )
    is_relabelled = components != labels
    edges.append(
        (
            components[is_relabelled],
            labels[is_relabelled],
            np.full(is_relabelled.sum(), np.nan),
        )
    )
    yield pa.record_batch(
        list(map(np.concatenate, zip(*edges, strict=True))),
        ["left_id", "right_id", "similarity"],
    )
