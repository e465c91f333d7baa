"""Test helpers for collecting and comparing results and building small inputs."""

import json
import math
import os
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions.clock import utc
from orderloom.operators.running import LONG_HISTORY_SETTING
from orderloom.sources.exports import SCHEMAS

NOW = utc(2025, 6, 30, 18)

# Force large-data code paths: sliced histories, multiple shuffle partitions, no broadcast joins.
LARGE_DATA_CONF = {
    LONG_HISTORY_SETTING: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_utc(value):
    if isinstance(value, datetime):
        tz_aware = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return tz_aware.astimezone(timezone.utc)
    return value


def rows(df, *columns):
    """Collect rows as tuples, with timestamps converted to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(*([_to_utc(value) for value in column.to_pylist()] for column in table))
    )


def collect_as_dicts(df):
    return [dict(zip(df.columns, row)) for row in rows(df)]


def values(df, column):
    return [value for (value,) in rows(df, column)]


def run_duckdb_query(sql, folder):
    """Run a DuckDB query on the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return column_names, [tuple(map(_to_utc, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        doubles = [f"{value:.6e}" for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), doubles

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9)
        return a == b

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, sql, folder):
    column_names, expected = run_duckdb_query(sql, folder)
    assert df.columns == column_names
    assert_same_rows(rows(df), expected)


def to_arrow_table(data, schema):
    """Convert tuples or dicts to an Arrow table. Missing dict keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, data, schema):
    return spark.createDataFrame(to_arrow_table(data, SCHEMAS.get(schema, schema)))


def write_export(folder, **tables):
    """Write an export with the given rows; all other tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def write_stream_file(folder, data, schema):
    """Add one Parquet file to a streaming source folder."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(folder.glob('*.parquet')))}.parquet"
    pq.write_table(to_arrow_table(data, SCHEMAS.get(schema, schema)), folder / name)


def order(order_id="o1", **fields):
    """Build a valid order in the source system's format."""
    return {
        "order_id": order_id,
        "user_id": "u1",
        "product_id": "p1",
        "amount": 10.0,
        "status": "completed",
        "order_timestamp": "2025-06-30 12:00:00",
        "created_at": "2025-06-30T12:00:00",
        **fields,
    }


def make_raw_order(order_id="o1", **fields):
    """Build a valid order feed row, including lineage columns."""
    lineage = {
        "record_id": 1,
        "ingestion_time": NOW,
        "source_file": "a.json",
        "file_modified_time": NOW,
        "operation_type": "INSERT",
        "processed_time": NOW,
    }
    return order(order_id, **{**lineage, **fields})


def write_landing_file(folder, name, lines, modified=NOW):
    """Write a JSON Lines landing file. Strings are written verbatim and dicts as JSON."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{name}"
    text = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    temp_path.write_text("".join(f"{line}\n" for line in text), encoding="utf-8")
    os.utime(temp_path, (modified.timestamp(), modified.timestamp()))
    temp_path.rename(folder / name)


def get_parquet_mtimes(folder):
    """Map each Parquet file under a folder to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(paths):
    """Temporarily zero-fill the files so that any query reading them fails."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in originals.items():
        path.write_bytes(content)


def count_table_scans(df):
    """Count the file scans in the executed plan."""
    return get_executed_plan(df).count("FileScan")
