"""One schema for JSON lines of mixed shape, inferred from every line.

What a field path holds is a set of value kinds. Sets merge by union, so partial results may be folded in
any order and any number of times: repeated lines, row order and batches don't matter.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flintwork.sources.json_lines import parse_object, without_trailing_comma

# Each kind of value is a bit; a path without values has none.
BOOLEAN, STRING, STRUCT, ARRAY, INTEGER, OTHER_NUMBER = (1 << i for i in range(6))
NAMES = {BOOLEAN: "boolean", STRING: "string", STRUCT: "struct", ARRAY: "array", INTEGER: "bigint",
         OTHER_NUMBER: "double", INTEGER | OTHER_NUMBER: "double"}
SIMPLE_TYPES = {"boolean": T.BooleanType(), "string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}


def fold_value(kinds: dict[str, int], path: str, value: object) -> None:
    """Add what ``value`` says about ``path`` and the paths below it."""
    kinds.setdefault(path, 0)
    if isinstance(value, bool):
        kinds[path] |= BOOLEAN
    elif isinstance(value, str):
        kinds[path] |= STRING
    elif isinstance(value, int):
        kinds[path] |= INTEGER if -(1 << 63) <= value < 1 << 63 else OTHER_NUMBER
    elif isinstance(value, float):
        kinds[path] |= OTHER_NUMBER
    elif isinstance(value, dict):
        kinds[path] |= STRUCT
        for key, inner in value.items():
            fold_value(kinds, f"{path}.{key}", inner)
    elif isinstance(value, list):
        kinds[path] |= ARRAY
        kinds.setdefault(f"{path}[]", 0)
        for inner in value:
            fold_value(kinds, f"{path}[]", inner)


def field_kinds(lines: DataFrame, line: str = "line") -> DataFrame:
    """Each field path of the object lines and the ``kinds`` of its values, as bits; mergeable by ``bit_or``."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: dict[str, int] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for key, value in json.loads(text).items():
                    fold_value(kinds, key, value)
        yield pa.RecordBatch.from_pydict({"path": pa.array(list(kinds), pa.string()), "kinds": pa.array(list(kinds.values()), pa.int32())})

    objects = lines.filter(parse_object(F.col(line)).isNotNull()).select(without_trailing_comma(F.col(line)).alias("line"))
    return objects.mapInArrow(fold, "path string, kinds int").groupBy("path").agg(F.bit_or("kinds").alias("kinds"))


def typed_paths(kinds: dict[str, int]) -> dict[str, tuple[str, bool]]:
    """Type of each path and whether it drifted; a drifted path is text, and none below it is kept."""
    types = {path: ("string", False) if not found else (NAMES.get(found, "string"), found not in NAMES)
             for path, found in kinds.items()}
    drifted = [path for path, (_, drift) in types.items() if drift]
    return {path: kind for path, kind in types.items() if not path.startswith(tuple(f"{top}{mark}" for top in drifted for mark in (".", "[]")))}


def as_struct(types: dict[str, tuple[str, bool]]) -> T.StructType:
    """The schema as a Spark type; an object that never has a key is read as text."""

    def below(path: str) -> list[str]:
        start = f"{path}." if path else ""
        return [key for key in sorted(types) if key.startswith(start) and not any(mark in key[len(start):] for mark in (".", "[]"))]

    def type_of(path: str) -> T.DataType:
        kind = types[path][0]
        if kind == "array":
            return T.ArrayType(type_of(f"{path}[]"))
        if kind == "struct":
            fields = [T.StructField(key[len(path) + 1:], type_of(key)) for key in below(path)]
            return T.StructType(fields) if fields else T.StringType()
        return SIMPLE_TYPES[kind]

    return T.StructType([T.StructField(key, type_of(key)) for key in below("")])


def read_as(lines: DataFrame, schema: T.StructType, line: str = "line", key: str = "line_no") -> DataFrame:
    """``key`` and the ``fields`` of every object line under ``schema``; values of drifted fields are text."""
    objects = lines.filter(parse_object(F.col(line)).isNotNull())
    return objects.select(key, F.from_json(without_trailing_comma(F.col(line)), schema, {"mode": "FAILFAST"}).alias("fields"))
