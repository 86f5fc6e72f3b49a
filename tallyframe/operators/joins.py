"""Equi-joins that handle key skew and never return ambiguous columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallyframe.functions.columns import all_of, column, columns
from tallyframe.operators.sizing import SizedDataFrame, is_broadcastable, measure
from tallyframe.operators.skew import (
    LEFT,
    RIGHT,
    JoinSide,
    salt_hot_keys,
    get_salted_keys,
    plan_salt_buckets,
    split_by_hot_keys,
)
from tallyframe.storage import materialize

JoinKeys = Sequence[str] | Mapping[str, str]

# Spark map lookups are linear scans, so a map literal is faster than a join only for small dictionaries.
MAX_INLINE_DICTIONARY = 256

_GRID_BLOCK_BYTES = 8 * 1024 * 1024


def join_tables(
    left: DataFrame,
    right: DataFrame | SizedDataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
    right_is_unique: bool = False,
    indicator: str | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``inner``, ``left``, ``right`` or ``full`` join.

    If a side is small, it is broadcast. Otherwise hot keys on both sides are detected and salted. This also
    covers skew that adaptive query execution cannot split: full outer joins and the non-preserved side of an
    outer join.

    Args:
        right: A DataFrame, whose size Spark estimates, or the result of ``measure``.
        on: Join keys shared by both sides, or a mapping from left to right names. A key with the same name on
            both sides appears once in the result. Other conflicting right columns get the suffix ``_right``.
        condition: An additional join predicate; null counts as false. It refers to columns by their output
            names. A row is unmatched if all of its key matches fail the predicate.
        nulls_match: Compare keys with null-safe equality, as ``GROUP BY`` does.
        right_is_unique: The right side has no hot keys, so skew detection is skipped for it.
        indicator: Name of an extra column that holds ``both``, ``left_only`` or ``right_only``.
        probe: A DataFrame with the same keys as ``left`` that is cheaper to scan for hot keys.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown join type {how!r}")
    keys = _normalize_join_keys(on)
    right_aliases = _make_unique_aliases(_unwrap_dataframe(right).columns, left.columns)
    aliased_right = _unwrap_dataframe(right).toDF(*right_aliases.values())
    joined_df = _salted_join(
        left,
        (
            SizedDataFrame(aliased_right, right.size)
            if isinstance(right, SizedDataFrame)
            else aliased_right
        ),
        {
            left_key: right_aliases[right_key.lower()]
            for left_key, right_key in keys.items()
        },
        how,
        nulls_match,
        right_is_unique,
        condition,
        probe,
    )

    output_cols = {
        name.lower(): column(name) for name in [*left.columns, *aliased_right.columns]
    }
    for left_key, right_key in keys.items():
        if left_key.lower() == right_key.lower():
            right_key_col = output_cols.pop(right_aliases[right_key.lower()].lower())
            if how in ("right", "full"):
                output_cols[left_key.lower()] = coalesce(
                    column(left_key), right_key_col
                ).alias(left_key)
    if indicator is not None:
        match_status = when(isnull(RIGHT.repeated), "left_only").when(
            isnull(LEFT.repeated), "right_only"
        )
        output_cols[indicator.lower()] = match_status.otherwise("both").alias(indicator)
    return joined_df.select(*output_cols.values())


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows that have a match in ``other``. Null keys never match."""
    return _filter_by_keys(rows, other, on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows with no match in ``other``, including all rows with a null key."""
    return _filter_by_keys(rows, other, on, "left_anti")


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all common columns, which come first in the result. Raise ``ValueError`` if there are none."""
    right_names = {name.lower() for name in right.columns}
    join_keys = [name for name in left.columns if name.lower() in right_names]
    joined_df = join_tables(left, right, join_keys, how)
    return joined_df.select(*columns([*join_keys, *joined_df.drop(*join_keys).columns]))


def join_as_structs(
    left: DataFrame, right: DataFrame, on: JoinKeys, names: tuple[str, str]
) -> DataFrame:
    """Inner join and return two struct columns, each holding the full row from one side."""
    right_aliases = {
        name.lower(): f"_field_{index}" for index, name in enumerate(right.columns)
    }
    keys = {
        left_key: right_aliases[right_key.lower()]
        for left_key, right_key in _normalize_join_keys(on).items()
    }
    return join_tables(left, right.toDF(*right_aliases.values()), keys).select(
        struct(*columns(left.columns)).alias(names[0]),
        struct(
            *[col(right_aliases[name.lower()]).alias(name) for name in right.columns]
        ).alias(names[1]),
    )


def join_on_array_contains(
    left: DataFrame, array_col: str, right: DataFrame, key: str
) -> DataFrame:
    """Join each left row to the right rows whose ``key`` is in its ``array_col``, and drop that column.

    Using ``array_contains`` as the join condition compares every pair of rows. Exploding the distinct
    elements gives the same result with an equi-join.
    """
    exploded_df = left.withColumn(
        "_element", explode(array_distinct(column(array_col)))
    ).drop(array_col)
    return join_tables(exploded_df, right, {"_element": key}).drop("_element")


def join_group_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a summary with one row per group back to the detail rows, using null-safe key equality."""
    return join_tables(
        rows, measure(summary_df), keys, nulls_match=True, right_is_unique=True
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not force a group into one partition."""
    return join_group_summary(rows, rows.groupBy(*columns(keys)).agg(*aggregates), keys)


def cross_join_codes(rows: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``rows`` and a code list.

    The list is hashed into blocks of bounded size and joined on the block ID. A typical code list is a single
    block that Spark broadcasts, so ``rows`` is not shuffled; a larger one never has to fit in one task.
    """
    sized_codes = measure(codes_df)
    num_blocks = lit(sized_codes.size // _GRID_BLOCK_BYTES + 1)
    replicated_df = rows.withColumn("_block", explode(sequence(lit(0), num_blocks - 1)))
    bucketed_codes = sized_codes.rows.withColumn(
        "_block", pmod(F.hash(*columns(codes_df.columns)), num_blocks)
    )
    return join_tables(
        replicated_df, SizedDataFrame(bucketed_codes, sized_codes.size), ["_block"]
    ).drop("_block")


def translate_codes(
    rows: DataFrame,
    row_key: str,
    array_col: str,
    lookup_df: DataFrame,
    default: str,
    max_inline: int = MAX_INLINE_DICTIONARY,
) -> DataFrame:
    """Return ``row_key`` and ``array_col`` with each code mapped to its label, keeping order and duplicates.

    ``lookup_df`` has two columns: a unique code and its label. Unknown and null codes become ``default``.
    Up to ``max_inline`` entries are inlined as a map literal, which avoids a shuffle. A larger lookup table is
    joined, and the arrays are rebuilt by grouping on ``row_key``, which must be unique.
    """
    lookup_df = lookup_df.toDF("_code", "_text").dropna()
    entries = lookup_df.take(max_inline + 1)
    if 0 < len(entries) <= max_inline:
        lookup_map = create_map(*[lit(value) for entry in entries for value in entry])
        labels = transform(
            column(array_col), lambda code: coalesce(lookup_map[code], lit(default))
        )
        return rows.select(column(row_key), labels.alias(array_col))

    exploded_df = rows.select(
        column(row_key),
        column(array_col).isNotNull().alias("_has_list"),
        posexplode_outer(column(array_col)).alias("_position", "_code"),
    )
    entry = struct("_position", coalesce("_text", lit(default)).alias("text"))
    sorted_entries = sort_array(collect_list(when(col("_position").isNotNull(), entry)))
    return (
        join_tables(exploded_df, lookup_df, ["_code"], "left", right_is_unique=True)
        .groupBy(column(row_key))
        .agg(when(bool_or("_has_list"), sorted_entries["text"]).alias(array_col))
    )


def _unwrap_dataframe(side: DataFrame | SizedDataFrame) -> DataFrame:
    return side.rows if isinstance(side, SizedDataFrame) else side


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, str) or not on:
        raise ValueError("a join needs a list or mapping of at least one key column")
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _make_unique_aliases(
    names: Sequence[str], reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map each lowercased name to an alias that collides with neither ``reserved_names`` nor other aliases."""
    reserved = {name.lower() for name in reserved_names}
    used = reserved | {name.lower() for name in names}
    aliases = {}
    for name in names:
        alias = name
        while name.lower() in reserved and alias.lower() in used:
            alias += "_right"
        used.add(alias.lower())
        aliases[name.lower()] = alias
    return aliases


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    key_mapping = _normalize_join_keys(on)
    keys = {name: f"_key_{index}" for index, name in enumerate(key_mapping)}
    distinct_keys = measure(
        other.select(*columns(key_mapping.values())).toDF(*keys.values()).distinct()
    )
    filtered_df = _salted_join(
        rows, distinct_keys, keys, how, nulls_match=False, right_is_unique=True
    )
    return filtered_df.select(*columns(rows.columns))


def _can_broadcast(
    left: DataFrame, right: DataFrame | SizedDataFrame, how: str
) -> bool:
    """Return whether either side can be broadcast. The preserved side of an outer join never can."""
    can_build_right = how not in ("right", "full")
    can_build_left = how in ("inner", "right")
    if isinstance(right, SizedDataFrame):
        return can_build_right and right.fits_broadcast
    return (can_build_right and is_broadcastable(right)) or (
        can_build_left and is_broadcastable(left)
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame | SizedDataFrame,
    keys: Mapping[str, str],
    how: str,
    nulls_match: bool,
    right_is_unique: bool,
    extra_condition: Column | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join DataFrames with disjoint column names, salting hot keys if needed.

    A side's ``repeated`` column is null in output rows that have no match from that side.
    """
    condition = all_of(
        (
            column(left_key).eqNullSafe(column(right_key))
            if nulls_match
            else column(left_key) == column(right_key)
        )
        for left_key, right_key in keys.items()
    )
    if extra_condition is not None:
        condition &= extra_condition
    salt_plan = None
    if not _can_broadcast(left, right, how):
        right_keys = (
            None
            if right_is_unique
            else _unwrap_dataframe(right).select(*columns(keys.values()))
        )
        salt_plan = plan_salt_buckets(
            (left if probe is None else probe).select(*columns(keys)), right_keys
        )

    def join_without_salt(left: DataFrame, right: DataFrame) -> DataFrame:
        flagged_left = left.withColumn(LEFT.repeated, lit(False))
        return flagged_left.join(
            right.withColumn(RIGHT.repeated, lit(False)), condition, how
        )

    def join_with_salt(left: DataFrame, right: DataFrame) -> DataFrame:
        salted_left = salt_hot_keys(
            left, list(keys), salt_plan, LEFT, nulls_match
        ).alias("_left")
        salted_right = salt_hot_keys(
            right, list(keys.values()), salt_plan, RIGHT, nulls_match
        ).alias("_right")
        salts_match = all_of(
            col(f"_left.{s.piece}") == col(f"_right.{s.piece}") for s in (LEFT, RIGHT)
        )
        return salted_left.join(salted_right, condition & salts_match, how)

    if salt_plan is None:
        return join_without_salt(
            left, right.for_join() if isinstance(right, SizedDataFrame) else right
        )
    if how not in ("left", "right", "full"):
        return join_with_salt(left, _unwrap_dataframe(right))
    is_matched = isnotnull(LEFT.repeated) & isnotnull(RIGHT.repeated)
    is_matched_or_unreplicated = is_matched | ~coalesce(LEFT.repeated, RIGHT.repeated)
    # A replicated row's key exists on the other side, so only an extra condition can leave the row unmatched.
    if extra_condition is None:
        return join_with_salt(left, _unwrap_dataframe(right)).filter(
            is_matched_or_unreplicated
        )

    # The hot-key join is read up to three times, so it is computed separately and materialized.
    regular_left, hot_left = split_by_hot_keys(
        left, list(keys), get_salted_keys(salt_plan)
    )
    regular_right, hot_right = split_by_hot_keys(
        _unwrap_dataframe(right), list(keys.values()), get_salted_keys(salt_plan)
    )
    columns_by_side = {LEFT: left.columns, RIGHT: _unwrap_dataframe(right).columns}
    result_df = join_without_salt(regular_left, regular_right)
    salt_cols = (
        col(f"_left.{RIGHT.piece}"),
        col(f"_right.{LEFT.piece}"),
        LEFT.copies,
        RIGHT.copies,
    )
    hot_df = materialize(
        join_with_salt(hot_left, hot_right).select(
            *columns(result_df.columns), *salt_cols
        ),
        "pairs",
    )
    result_df = result_df.union(
        hot_df.filter(is_matched_or_unreplicated).select(*columns(result_df.columns))
    )
    for side, join_type, other_side in ((LEFT, "left", RIGHT), (RIGHT, "right", LEFT)):
        if how in (join_type, "full"):
            unmatched_replicas = hot_df.filter(~is_matched & col(side.repeated))
            unmatched_df = _find_unmatched_replicated_rows(
                unmatched_replicas, columns_by_side[side], side, col(other_side.piece)
            )
            result_df = result_df.unionByName(unmatched_df, allowMissingColumns=True)
    return result_df


def _find_unmatched_replicated_rows(
    unmatched_replicas: DataFrame, names: Sequence[str], side: JoinSide, piece: Column
) -> DataFrame:
    """Return the rows whose replicas found no match in any salt bucket of the other side.

    Duplicate rows have the same outcome in each bucket, so they are counted together and need no row ID.
    """
    group_cols = [*columns(names), side.repeated, side.copies]
    counts_per_bucket = unmatched_replicas.groupBy(*group_cols, piece).agg(
        count("*").alias("_equal_rows")
    )
    counts_per_row = counts_per_bucket.groupBy(*group_cols, "_equal_rows").agg(
        count("*").alias("_failed_pieces")
    )
    unmatched_df = counts_per_row.filter(col("_failed_pieces") == col(side.copies))
    exploded_df = unmatched_df.withColumn(
        "_copy", explode(sequence(lit(1), col("_equal_rows")))
    )
    return exploded_df.select(*columns(names), side.repeated)
