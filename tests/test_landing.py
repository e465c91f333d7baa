"""Tests for landing file parsing (against Python's JSON parser), schema inference and evolution."""

import json
from collections import defaultdict

import pytest

from orderloom.functions.clock import DAY
from orderloom.queries.ingestion import schema_drift
from orderloom.queries.validation import rescue_columns
from orderloom.sources import schemas
from orderloom.sources.exports import read_export
from orderloom.sources.landing import METADATA_COLUMNS, ORDER_SCHEMA
from orderloom.sources.tables import read_table
from orderloom.streaming.ingest import load_bronze
from tests.support import (
    NOW,
    frame,
    write_landing_file,
    order,
    collect_as_dicts,
    rows,
    sample_dir,
    write_export,
)

# Synthetic test data: deliberately malformed or unusual lines.
EDGE_CASE_LINES = [
    json.dumps(order()),
    json.dumps(order(amount=7, user_id=42), separators=(",", ":")),
    json.dumps(order(status='a, "b" } é\n')),
    json.dumps(order(coupon=None, tags=["a", 1], shipping={"city": "Ulm"})),
    json.dumps(order()) + " trailing",
    json.dumps(order()) + json.dumps(order()),
    json.dumps(order())[:-1],
    json.dumps([order()]),
    *(
        json.dumps(order(amount=value))
        for value in ("12.5", "", "NaN", True, None, [1], {"a": 1})
    ),
    '  {"amount" : 1e2 , "order_id" : "o2"}  ',
    '{"Amount": 5, "a.b": 1, "": 2}',
    '{"amount": NaN}',
    "{'order_id': 'o3'}",
    '{"order_id": "o4",}',
    '{"order_id": "o5"},{}]',
    "{}",
    "null",
    "17",
    "order_id,user_id",
    "",
    " \t ",
]


def refuse(constant):
    raise ValueError(constant)


def parse_line_in_python(line):
    try:
        record = json.loads(line, parse_constant=refuse)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        fields = dict.fromkeys(ORDER_SCHEMA.names)
        return {
            **fields,
            "is_malformed": True,
            "rescued_fields": [],
            "rescued_data": line,
        }

    rescued_data = {
        name: value for name, value in record.items() if name not in ORDER_SCHEMA.names
    }
    if type(record.get("amount")) not in (int, float, type(None)):
        rescued_data["amount"] = record.pop("amount")
    fields = {name: record.get(name) for name in ORDER_SCHEMA.names}
    for name, value in fields.items():
        if value is not None and name != "amount":
            fields[name] = str(value)
    rescued_columns = {
        "rescued_fields": sorted(rescued_data),
        "rescued_data": rescued_data or None,
    }
    return {**fields, "is_malformed": False, **rescued_columns}


@pytest.fixture(params=["awkward", "sample"])
def lines_dir(request, tmp_path):
    if request.param == "sample":
        return sample_dir("sf0.01")
    lines = [
        (f"{n % 2}.json", n, NOW - n % 2 * DAY, line)
        for n, line in enumerate(EDGE_CASE_LINES)
    ]
    return write_export(tmp_path, landing_lines=lines)


def read_non_blank_lines(spark, folder):
    lines = collect_as_dicts(read_export(spark, folder, "landing_lines"))
    return [row for row in lines if row["line"].strip()]


def test_rescued_columns_match_python_json_parser(spark, lines_dir):
    parsed = {}
    for row in collect_as_dicts(rescue_columns(spark, lines_dir)):
        if row["rescued_fields"]:
            row["rescued_data"] = json.loads(row["rescued_data"])
        parsed[row.pop("source_file"), row.pop("line_no")] = row
    assert parsed == {
        (row["source_file"], row["line_no"]): parse_line_in_python(row["line"])
        for row in read_non_blank_lines(spark, lines_dir)
    }


def test_schema_drift_matches_python_json_parser(spark, lines_dir):
    files_by_field = defaultdict(list)
    for row in read_non_blank_lines(spark, lines_dir):
        parsed = parse_line_in_python(row["line"])
        for name in [None] if parsed["is_malformed"] else parsed["rescued_fields"]:
            files_by_field[name].append((row["file_modified_time"], row["source_file"]))
    assert set(rows(schema_drift(spark, lines_dir))) == {
        (name, len(files), len(set(files)), min(files)[0], max(files)[0])
        for name, files in files_by_field.items()
    }


def test_types_are_inferred_from_all_well_formed_lines(spark):
    lines = [
        '{"whole": 1, "number": 1, "flag": true, "mixed": 1, "nothing": null, "point": 2.0}',
        '{"whole": -9223372036854775808, "number": 1.5, "mixed": "a", "day": "2025-06-30"}',
        '{"nested": {"a": [1]}, "list": [], "a b": 1, "huge": 99999999999999999999}',
        '{"nested": {"b": "x"}, "list": ["a"], "shape": [1]}',
        '{"shape": {"a": 1}}',
        '{"twice": 1, "twice": 2, "beside": true}',
        '{"cut_off": 1',
        '{"followed": 1} by text',
    ]
    schema = schemas.infer_schema_from_lines(
        frame(spark, [(line,) for line in lines], "line string")
    )
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        "whole": "bigint",
        "number": "double",
        "flag": "boolean",
        "mixed": "string",
        "nothing": "string",
        "point": "double",
        "day": "string",
        "nested": "struct<a:array<bigint>,b:string>",
        "list": "array<string>",
        "a b": "bigint",
        "huge": "double",
        "shape": "string",
        "twice": "bigint",
        "beside": "boolean",
    }


def test_schema_inference_and_evolution_enforce_field_limits(spark, tmp_path):
    lines_df = frame(spark, [('{"a": 1, "b": 2, "c": 3}',)], "line string")
    with pytest.raises(schemas.TooManyFieldsError, match="fixed schema"):
        schemas.evolve_schema(ORDER_SCHEMA, lines_df, max_new_fields=2)
    write_landing_file(tmp_path, "1.json", [{"a": {"b": 'not a "key": 1', "c": 2}}])
    assert schemas.infer_schema(spark, str(tmp_path), max_fields=3).names == ["a"]
    with pytest.raises(schemas.TooManyFieldsError):
        schemas.infer_schema(spark, str(tmp_path), max_fields=2)


@pytest.fixture
def load(spark, tmp_path):
    def run_load(schema_mode="fixed"):
        target = str(tmp_path / "bronze")
        landing = str(tmp_path / "in")
        load_bronze(
            spark, landing, target, NOW, schema_mode, full_path=False
        ).awaitTermination()
        return read_table(spark, target)

    return run_load


def test_each_file_is_ingested_once_with_lineage(load, tmp_path):
    write_landing_file(tmp_path / "in", "a+b 50%.json", [order("o1"), "", "not json"])
    load()
    write_landing_file(
        tmp_path / "in" / "day=1", "old.json", [order("o2")], modified=NOW - 400 * DAY
    )
    load()
    bronze_df = load()
    assert bronze_df.columns == [*ORDER_SCHEMA.names, *METADATA_COLUMNS]
    assert rows(
        bronze_df.sort("order_id"), "source_file", "file_modified_time", "_rescued_data"
    ) == [
        ("a+b 50%.json", NOW, "not json"),
        ("a+b 50%.json", NOW, None),
        ("old.json", NOW - 400 * DAY, None),
    ]


def test_inferred_schema_is_persisted_and_reused(load, tmp_path):
    write_landing_file(tmp_path / "in", "1.json", [order("o1", quantity=2)])
    load("infer")
    write_landing_file(
        tmp_path / "in", "2.json", [order("o2", quantity="two", gift=True)]
    )
    assert rows(load("infer").sort("order_id"), "quantity", "_rescued_data") == [
        (2, None),
        (None, '{"quantity":"two","gift":true}'),
    ]


def test_schema_evolution_adds_columns_with_nulls_for_existing_rows(load, tmp_path):
    write_landing_file(tmp_path / "in", "1.json", [order("o1")])
    load("evolve")
    order_with_new_fields = order("o2", channel="web", coupon=None, Amount=3)
    write_landing_file(tmp_path / "in", "2.json", [order_with_new_fields, '{"cut": 1'])
    bronze_df = load("evolve")
    new_columns = ["Amount_2", "channel", "coupon"]
    assert bronze_df.columns == [*ORDER_SCHEMA.names, *new_columns, *METADATA_COLUMNS]
    assert rows(
        bronze_df.sort("order_id"), "order_id", "channel", "Amount_2", "_rescued_data"
    ) == [
        (None, None, None, '{"cut": 1'),
        ("o1", None, None, None),
        ("o2", "web", "3", None),
    ]
