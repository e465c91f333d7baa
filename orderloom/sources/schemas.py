"""Schema inference, versioning and evolution for JSON landing files."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    explode_outer,
    json_object_keys,
    lit,
    map_keys,
    regexp_extract_all,
    schema_of_variant_agg,
    size,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from orderloom.operators.figures import literal_table
from orderloom.session import setting
from orderloom.sources import storage
from orderloom.sources.landing import (
    METADATA_COLUMNS,
    JSON_NAME,
    json_names,
    read_lines,
    with_json_fields,
)

MAX_NEW_FIELDS = 10_000

# Partition column for tables partitioned by the date of one of their timestamp columns.
PARTITION_DATE = "_date"


class TooManyFieldsError(ValueError):
    """The field limit was exceeded, likely because JSON keys hold data values. Not retryable."""


class SchemaStore:
    """Versioned schema storage, with one JSON file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest(self) -> StructType | None:
        versions = self._versions()
        return self._read(versions[-1]) if versions else None

    def save(self, schema: StructType) -> None:
        """Save the schema as a new version unless it matches the latest one."""
        schema = schema.toNullable()
        versions = self._versions()
        if not versions or self._read(versions[-1]) != schema:
            path = storage.join(self.folder, f"v{len(versions) + 1:06}.json")
            storage.write_text(self.spark, path, schema.json())

    def _versions(self) -> list[str]:
        return storage.find(self.spark, self.folder, "v*.json")

    def _read(self, version: str) -> StructType:
        return read_schema(self.spark, storage.join(self.folder, version))


def read_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(json.loads(storage.read_text(spark, path)))


def infer_schema(
    spark: SparkSession,
    landing_dir: str,
    schema_location: str | None = None,
    options: Mapping[str, object] | None = None,
    max_fields: int = MAX_NEW_FIELDS,
) -> StructType:
    """Infer the schema of all files in a landing folder, allowing at most ``max_fields`` fields.

    If ``schema_location`` is set, the result is saved there and later calls skip the scan.
    """
    store = SchemaStore(spark, schema_location) if schema_location else None
    schema = store.latest() if store else None
    if schema is None:
        lines_df = read_lines(spark, landing_dir, options=options)
        _check_field_limit(lines_df, max_fields)
        schema = infer_schema_from_lines(lines_df)
        if store and schema.fields:
            store.save(schema)
    return schema


def infer_schema_from_lines(lines_df: DataFrame) -> StructType:
    """Infer the merged schema of well-formed lines, including nested fields, in one aggregation.

    Integers map to bigint and other numbers to double. All-null and mixed-type fields map to
    string. If an object has duplicate keys, the last value is used.
    """
    record = when(col("_members").isNotNull(), try_parse_json("line"))
    with setting(lines_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        variant_schema = (
            with_json_fields(lines_df).agg(schema_of_variant_agg(record)).first()[0]
        )
    if not variant_schema.startswith("OBJECT"):
        return StructType()
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _column_type(DataType.fromDDL(ddl))


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return the name and base type of each top-level field, such as ``bigint`` or ``struct``."""
    field_types = [
        (field.name, field.dataType.simpleString().partition("<")[0])
        for field in schema
    ]
    return literal_table(spark, field_types, "field_name string, data_type string")


def new_field_names(
    schema: StructType, lines_df: DataFrame, max_new_fields: int
) -> list[str]:
    """Return the top-level field names in well-formed lines that are not in ``schema``."""

    def get_new_keys(keys: Column) -> Column:
        return array_except(keys, lit(json_names(schema)))

    # Prefilter with a lenient key scan so only the few lines with new keys need strict parsing.
    parsed_df = with_json_fields(
        lines_df.filter(size(get_new_keys(json_object_keys("line"))) > 0)
    )
    names_df = parsed_df.select(
        explode_outer(get_new_keys(map_keys("_members"))).alias("name")
    )
    return _distinct_names(names_df, max_new_fields)


def extend_schema(schema: StructType, fields: Iterable[StructField]) -> StructType:
    """Return ``schema`` with any missing fields appended, preserving existing column types.

    Spark column names are case-insensitive. A field whose name collides is renamed to the first
    available of ``name_2``, ``name_3`` and so on, with its original JSON name kept in metadata.
    """
    columns = list(schema)
    known_json_names = set(json_names(schema))
    used_names = {
        name.lower() for name in ("", *schema.names, *METADATA_COLUMNS, PARTITION_DATE)
    }
    for field in fields:
        if field.name not in known_json_names:
            candidates = chain(
                [field.name], (f"{field.name}_{suffix}" for suffix in count(2))
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
            metadata = {} if name == field.name else {JSON_NAME: field.name}
            columns.append(
                StructField(name, _to_parquet_type(field.dataType), metadata=metadata)
            )
    return StructType(columns)


def evolve_schema(
    schema: StructType, lines_df: DataFrame, max_new_fields: int = MAX_NEW_FIELDS
) -> StructType:
    """Add a column for each new field, raising an error if there are more than ``max_new_fields``.

    New columns are strings: the first few values are not enough to infer a reliable type, and a
    string can hold any later value.
    """
    names = new_field_names(schema, lines_df, max_new_fields)
    return extend_schema(schema, (StructField(name, StringType()) for name in names))


def _check_field_limit(lines_df: DataFrame, limit: int) -> None:
    """Enforce the limit on distinct keys at any depth, using a shuffle before the schema merge."""
    keys = regexp_extract_all(
        "line", lit(r'"((?:[^"\\]++|\\.)*+)"\s*+:|"(?:[^"\\]++|\\.)*+"')
    )
    _distinct_names(
        lines_df.select(explode_outer(keys).alias("name")).filter("name != ''"), limit
    )


def _distinct_names(names_df: DataFrame, limit: int) -> list[str]:
    rows = names_df.dropna().distinct().take(limit + 1)
    if len(rows) > limit:
        raise TooManyFieldsError(
            f"The files have more than {limit} new fields, so their keys are probably data. Raise "
            "max_new_fields, or load them with a fixed schema, which keeps them as rescued data."
        )
    return sorted(row.name for row in rows)


def _column_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _column_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_column_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, (LongType, BooleanType)) else StringType()


def _to_parquet_type(data_type: DataType) -> DataType:
    """Fall back to a JSON string for types containing an empty struct, which Parquet rejects."""
    return StringType() if "struct<>" in data_type.simpleString() else data_type
