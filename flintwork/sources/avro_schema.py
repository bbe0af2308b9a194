"""Avro record schemas (.avsc JSON) as Spark table schemas.

Parquet files are written and read under the converted schema, so the Avro
record shape survives without Avro code generation.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PRIMITIVES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "bytes": T.BinaryType(),
}


def avro_to_struct(avsc: str | dict) -> T.StructType:
    """Convert an Avro record schema to a StructType; a union with null is a nullable field."""
    record = json.loads(avsc) if isinstance(avsc, str) else avsc
    if record.get("type") != "record":
        raise ValueError("expected an Avro record schema")
    fields = []
    for field in record["fields"]:
        kind = field["type"]
        nullable = False
        if isinstance(kind, list):
            branches = [b for b in kind if b != "null"]
            nullable = len(branches) < len(kind)
            if len(branches) != 1:
                raise ValueError(f"unsupported union for {field['name']}: {kind}")
            kind = branches[0]
        if isinstance(kind, dict):
            if kind.get("type") == "array":
                item = _PRIMITIVES[kind["items"]]
                spark_type = T.ArrayType(item)
            else:
                raise ValueError(f"unsupported type for {field['name']}: {kind}")
        else:
            spark_type = _PRIMITIVES[kind]
        fields.append(T.StructField(field["name"], spark_type, nullable))
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, failing on nulls in required fields."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            col = F.when(col.isNotNull(), col).otherwise(
                F.raise_error(F.lit(f"null value in required field {field.name}")))
        cols.append(col.alias(field.name))
    return df.select(*cols)


def write_avro_shaped_parquet(df: DataFrame, avsc: str | dict, path: str) -> None:
    """Write Parquet shaped by an Avro record schema, replacing ``path``."""
    conform(df, avro_to_struct(avsc)).write.mode("overwrite").parquet(path)


def read_avro_shaped_parquet(spark: SparkSession, avsc: str | dict, path: str) -> DataFrame:
    """Read Parquet back under the schema converted from the Avro record schema."""
    return spark.read.schema(avro_to_struct(avsc)).parquet(path)


# What each stored type may be read as, besides itself.
PROMOTIONS = {"int": {"long", "float", "double"}, "long": {"float", "double"}, "float": {"double"},
              "string": {"bytes"}, "bytes": {"string"}}


class IncompatibleSchemas(ValueError):
    """A stored record schema cannot be read under another one."""


def _branch(kind: object) -> object:
    """The type of a field, or of the one branch of its union with null."""
    if isinstance(kind, list):
        others = [branch for branch in kind if branch != "null"]
        return others[0] if len(others) == 1 else others
    return kind


def resolve(writer: dict, reader: dict) -> list[F.Column]:
    """Columns that turn records stored under ``writer`` into records of ``reader``.

    A field takes the stored field of its own name, or else of an alias; narrower numbers widen; a missing
    field takes its default, and stored fields that ``reader`` doesn't know are dropped. A missing field
    without a default and a type that doesn't widen raise ``IncompatibleSchemas``, which names the field.
    """
    stored = {field["name"]: field for field in writer["fields"]}
    columns = []
    for field, target in zip(reader["fields"], avro_to_struct(reader).fields, strict=True):
        name = next((name for name in [field["name"], *field.get("aliases", [])] if name in stored), None)
        if name is None:
            if "default" not in field:
                raise IncompatibleSchemas(f"field {field['name']} is not stored and has no default")
            value = F.lit(field["default"])
        else:
            old, new = _branch(stored[name]["type"]), _branch(field["type"])
            if old != new and not (isinstance(old, str) and new in PROMOTIONS.get(old, ())):
                raise IncompatibleSchemas(f"field {field['name']}: {old} cannot be read as {new}")
            value = F.col(name)
        columns.append(value.cast(target.dataType).alias(target.name))
    return columns


def write_records(df: DataFrame, avsc: str, path: str) -> None:
    """Write Parquet shaped by a record schema, and the schema itself beside it, replacing both."""
    write_avro_shaped_parquet(df, avsc, f"{path}/records")
    df.sparkSession.createDataFrame([(json.dumps(json.loads(avsc)),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/schema")


def read_records(spark: SparkSession, path: str, avsc: str) -> DataFrame:
    """Read what ``write_records`` stored, under the possibly newer schema ``avsc``."""
    writer, reader = json.loads(spark.read.text(f"{path}/schema").first()[0]), json.loads(avsc)
    columns = resolve(writer, reader)
    return conform(read_avro_shaped_parquet(spark, writer, f"{path}/records").select(*columns), avro_to_struct(reader))
