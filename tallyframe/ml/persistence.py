"""Saving a fitted model as one folder: its tables, arrays and MLlib stages, and one JSON file for the rest.

A model is a dataclass or named tuple. Its fields hold JSON values, dates, times, decimals, NumPy arrays,
DataFrames, MLlib stages, further such classes, or lists and mappings of these. Nothing is pickled, and no
class is imported by its saved name: the reader names the classes that it trusts.
"""

import dataclasses
import datetime
import io
import json
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from functools import partial

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tallyframe.storage import (
    join_path,
    read_bytes,
    read_text,
    require_paths_absent,
    write_bytes,
    write_text,
)

_MODEL_FILE = "model.json"

# The types that are saved as their text, each with the function that reads it.
_PARSERS = {
    "date": datetime.date.fromisoformat,
    "datetime": datetime.datetime.fromisoformat,
    "Decimal": Decimal,
}


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write ``model`` to a new folder. The JSON file comes last, so an unfinished folder cannot be loaded."""
    require_paths_absent(spark, path)
    writers = {}

    def attach(kind: str, write: Callable[[str], None]) -> dict[str, int]:
        number = len(writers)
        writers[_part_path(path, kind, number)] = write
        return {kind: number}

    def describe(value: object) -> object:
        name = type(value).__name__
        if isinstance(value, DataFrame):
            return attach("table", value.write.parquet)
        if isinstance(value, np.ndarray) and not value.dtype.hasobject:
            return attach("array", partial(_write_array, spark, value))
        if isinstance(value, MLWritable):
            return {"class": name, **attach("mllib", value.save)}
        if (fields := _field_names(value)) is not None:
            return {
                "class": name,
                "fields": {field: describe(getattr(value, field)) for field in fields},
            }
        if isinstance(value, Mapping):
            return {"items": describe(list(value.items()))}
        if isinstance(value, (list, tuple)):
            return [describe(item) for item in value]
        if isinstance(value, np.generic):
            return value.item()
        if value is None or isinstance(value, (str, int, float)):
            return value
        if name in _PARSERS:
            return {"type": name, "text": str(value)}
        raise TypeError(f"cannot save a {name}; {__name__} lists what a model may hold")

    description = json.dumps(describe(model), indent=1)
    for part, write in writers.items():
        write(part)
    write_text(spark, join_path(path, _MODEL_FILE), description)


def load_model(spark: SparkSession, path: str, classes: Iterable[type]) -> object:
    """Read what :func:`save_model` wrote, with plain tuples as lists. The folder may have been moved."""
    known = {kind.__name__: kind for kind in classes}

    def build(described: object) -> object:
        match described:
            case {"table": number}:
                return spark.read.parquet(_part_path(path, "table", number))
            case {"array": number}:
                return np.load(
                    io.BytesIO(read_bytes(spark, _part_path(path, "array", number)))
                )
            case {"class": name} if name not in known:
                raise ValueError(
                    f"the model in {path} needs the class {name}, which was not supplied"
                )
            case {"class": name, "mllib": number}:
                return known[name].load(_part_path(path, "mllib", number))
            case {"class": name, "fields": fields}:
                return known[name](
                    **{field: build(value) for field, value in fields.items()}
                )
            case {"items": items}:
                return dict(build(items))
            case {"type": name, "text": text}:
                return _PARSERS[name](text)
            case list():
                return [build(item) for item in described]
        return described

    return build(json.loads(read_text(spark, join_path(path, _MODEL_FILE))))


def _field_names(value: object) -> Iterable[str] | None:
    if dataclasses.is_dataclass(value):
        return [field.name for field in dataclasses.fields(value)]
    return getattr(value, "_fields", None) if isinstance(value, tuple) else None


def _write_array(spark: SparkSession, array: np.ndarray, path: str) -> None:
    content = io.BytesIO()
    np.save(content, array, allow_pickle=False)
    write_bytes(spark, path, content.getvalue())


def _part_path(path: str, kind: str, number: int) -> str:
    return join_path(path, f"{kind}_{number}")
