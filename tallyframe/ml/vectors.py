"""Column expressions for feature vectors: numeric features followed by one-hot encoded categorical features.

A dense vector is an array of doubles. A sparse vector is a struct of its ``size``, the ascending ``indexes`` of
its non-zero slots and their ``values``, so its storage grows with the number of columns rather than levels.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    from_json,
    least,
    lit,
    nanvl,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

# One expression per slot is fastest, but would bloat the generated code above this many slots.
_MAX_LISTED_SLOTS = 64


class OneHot(NamedTuple):
    """A one-hot encoding of ``index`` with length ``slots``. An index of ``slots`` or more encodes as all zeros."""

    index: Column
    slots: int


def dense_vector(numbers: Sequence[Column], categories: Sequence[OneHot]) -> Column:
    """Build a dense feature vector. Null and NaN numbers become 0, and a null index makes the vector null."""
    zero = lit(0.0)
    values = [_to_feature_value(number) for number in numbers]
    if sum(slots for _, slots in categories) <= _MAX_LISTED_SLOTS:
        indicators = [
            (index == slot).cast("double")
            for index, slots in categories
            for slot in range(slots)
        ]
        vector = array(*values, *indicators).cast("array<double>")
    else:
        segments = [array(*values).cast("array<double>")]
        for index, slots in categories:
            segments.append(array_repeat(zero, least(index, lit(slots)).cast("int")))
            segments.append(array_repeat(lit(1.0), (index < slots).cast("int")))
            segments.append(array_repeat(zero, (slots - 1 - index).cast("int")))
        vector = concat(*segments)
    for index, _ in categories:
        vector = when(index.isNotNull(), vector)
    return vector


def sparse_vector(numbers: Sequence[Column], categories: Sequence[OneHot]) -> Column:
    """Build a sparse feature vector. Null and NaN numbers become 0, and a null index encodes as all zeros."""
    values = [_to_feature_value(number) for number in numbers]
    values += [when(index < slots, 1.0).otherwise(0.0) for index, slots in categories]
    *offsets, size = accumulate(
        (slots for _, slots in categories), initial=len(numbers)
    )
    one_hot_positions = [
        index + offset for (index, _), offset in zip(categories, offsets, strict=True)
    ]
    positions = [*range(len(numbers)), *one_hot_positions]
    indexes = [
        when(value != 0, pos).otherwise(-1)
        for pos, value in zip(positions, values, strict=True)
    ]
    return struct(
        lit(size).cast("bigint").alias("size"),
        array_remove(array(*indexes).cast("array<bigint>"), -1).alias("indexes"),
        array_remove(array(*values).cast("array<double>"), 0.0).alias("values"),
    )


def to_mllib(sparse_col: Column) -> Column:
    """Convert a sparse vector to an MLlib ``VectorUDT`` inside the JVM. Its size must fit in 32 bits."""
    vector_struct = struct(
        lit(0).alias("type"),
        sparse_col["size"].alias("size"),
        sparse_col["indexes"].alias("indices"),
        sparse_col["values"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(
        to_json(struct(vector_struct.alias("vector"))), schema, {"mode": "FAILFAST"}
    )["vector"]


def _to_feature_value(number: Column) -> Column:
    return nanvl(coalesce(number.cast("double"), lit(0.0)), lit(0.0))
