"""Streaming ingestion and lossless parsing of JSON Lines order files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_filter,
    map_keys,
    octet_length,
    raise_error,
    replace,
    size,
    sort_array,
    substring_index,
    to_json,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderloom.functions.clock import Clock, to_timestamp_column

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("user_id", StringType()),
        StructField("product_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("status", StringType()),
        StructField("order_timestamp", StringType()),
        StructField("created_at", StringType()),
    ]
)

# Metadata columns added to each record in the bronze layer.
METADATA_COLUMNS = (
    "ingestion_time",
    "source_file",
    "file_modified_time",
    "operation_type",
    "_rescued_data",
)

# Metadata key that stores the original JSON field name of a renamed column.
JSON_NAME = "json_name"

# By default, Spark silently skips subfolders and any file whose modification time is more than a
# week older than that of the newest file.
_SOURCE_DEFAULTS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_names(schema: StructType) -> list[str]:
    """Return the source JSON field name for each column in the schema."""
    return [field.metadata.get(JSON_NAME, field.name) for field in schema]


def columns_by_field(schema: StructType) -> dict[str, str]:
    return dict(zip(json_names(schema), schema.names))


def read_lines(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read lines from a landing folder with each source file's path, name and modification time.

    In streaming mode, each file is read once. ``options`` are passed to Spark's file source, e.g.
    ``maxFilesPerTrigger`` to rate-limit a backlog or ``pathGlobFilter`` to exclude unrelated files.
    """
    reader = spark.readStream if stream else spark.read
    raw_df = reader.options(**{**_SOURCE_DEFAULTS, **(options or {})}).text(folder)
    return raw_df.select(
        col("value").alias("line"),
        _file_path().alias("file_path"),
        _percent_decode("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("file_modified_time"),
    )


def list_files(
    spark: SparkSession, folder: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """List non-empty landing files without opening them, using the same path format as bronze."""
    reader = spark.read.format("binaryFile").options(
        **{**_SOURCE_DEFAULTS, **(options or {})}
    )
    return reader.load(folder).select(
        _file_path().alias("source_file"),
        col("modificationTime").alias("file_modified_time"),
        col("length").alias("size_bytes"),
    )


def with_json_fields(lines_df: DataFrame, where: Column | None = None) -> DataFrame:
    """Parse all lines, or only those matching ``where``, into a ``_members`` map of strings.

    The map is null unless the line is exactly one JSON object. Spark's parser stops after the
    first JSON value, so each line is wrapped in an array ending in a hash-based sentinel that the
    line cannot spoof. This makes Spark parse the whole line and treat trailing text as malformed.
    """
    sentinel = xxhash64("line").cast("string")
    wrapped = concat(lit("["), "line", lit(',{"end":"'), sentinel, lit('"}]'))
    if where is not None:
        wrapped = when(where, wrapped)
    parsed_df = lines_df.withColumn(
        "_members", from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    )
    objects = col("_members")
    is_single_object = when(size(objects) == 2, objects[1]["end"] == sentinel)
    return parsed_df.withColumn("_members", when(is_single_object, objects[0]))


def rescue_columns(lines_df: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Replace the ``line`` column with the parsed schema fields and any rescued data.

    ``rescued_fields`` lists unknown fields and type mismatches, and ``rescued_data`` holds them as
    JSON. A line that is not a JSON object is flagged with ``is_malformed`` and rescued in full.
    Blank lines are dropped.
    """
    return _parse(lines_df, schema).select(
        *(name for name in lines_df.columns if name != "line"),
        "_record.*",
        col("_record").isNull().alias("is_malformed"),
        coalesce("_misfits", _empty_string_array()).alias("rescued_fields"),
        col("_rescued_data").alias("rescued_data"),
    )


def bronze_orders(
    lines_df: DataFrame,
    schema: StructType = ORDER_SCHEMA,
    clock: Clock = None,
    full_path: bool = True,
    stop_at_new_field: bool = False,
) -> DataFrame:
    """Build a bronze record with lineage columns for each non-blank line from :func:`read_lines`.

    Fields not in the schema are rescued, or fail the query if ``stop_at_new_field`` is set.
    """
    rescued = col("_rescued_data")
    if stop_at_new_field:
        error_message = concat(lit("Bronze has no column for "), col("_unknown")[0])
        rescued = when(size("_unknown") > 0, raise_error(error_message)).otherwise(
            rescued
        )
    return _parse(lines_df, schema).select(
        "_record.*",
        to_timestamp_column(clock).alias("ingestion_time"),
        col("file_path" if full_path else "file_name").alias("source_file"),
        "file_modified_time",
        lit("INSERT").alias("operation_type"),
        rescued.alias("_rescued_data"),
    )


def _parse(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``_record`` (null if malformed), ``_misfits`` (rescued field names) and ``_rescued_data``.

    Most lines are parsed once. Only lines that may hold data missing from the record are reparsed.
    """
    line, record, fields, rescued_keys = map(
        col, ("line", "_record", "_members", "_misfits")
    )
    names = json_names(schema)
    source_schema = StructType(
        [StructField(name, f.dataType) for name, f in zip(names, schema)]
    )
    parsed_df = (
        lines_df.filter(line.startswith("{") | line.rlike(r"(?U)\S"))
        .withColumn(
            "_record", from_json(line, source_schema, _STRICT_JSON).cast(schema)
        )
        .withColumn("_settled", _is_fully_parsed(record, line, schema))
    )
    type_mismatches = [
        when(
            fields[name].isNotNull() & record[field.name].isNull(), lit([name])
        ).otherwise(_empty_string_array())
        for name, field in zip(names, schema)
        if field.dataType != StringType()
    ]
    rescued_values = map_filter(
        from_json(line, "map<string,variant>"),
        lambda key, _: array_contains(rescued_keys, key),
    )
    rescued = when(record.isNull(), line).when(
        size(rescued_keys) > 0, coalesce(to_json(rescued_values), line)
    )
    return (
        with_json_fields(parsed_df, where=~col("_settled"))
        .withColumn("_unknown", array_except(map_keys(fields), lit(names)))
        .withColumn("_misfits", sort_array(concat("_unknown", *type_mismatches)))
        .withColumn("_record", when(col("_settled") | fields.isNotNull(), record))
        .withColumn("_rescued_data", rescued)
    )


def _is_fully_parsed(record: Column, line: Column, schema: StructType) -> Column:
    """Return a condition that is true only if the parsed record captures the whole line.

    There is no trailing text if the line ends at its first closing brace, and there are no extra
    fields if the record's non-null value count equals the line's comma count plus one.
    """
    num_values = sum(record[name].isNotNull().cast("int") for name in schema.names)
    num_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    end_pos = octet_length(substring_index(line, "}", 1)) + 1
    return (
        line.startswith("{")
        & (num_values == num_commas + 1)
        & (end_pos == octet_length(line))
    )


def _empty_string_array() -> Column:
    return array().cast("array<string>")


def _file_path() -> Column:
    """Normalize the file path: streaming reads report ``file:///`` and batch reads ``file:/``."""
    return replace(_percent_decode("_metadata.file_path"), lit(":///"), lit(":/"))


def _percent_decode(uri_column: str) -> Column:
    """Decode a percent-encoded file name or path from Spark, preserving literal plus signs."""
    uri = col(uri_column)
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)
