"""Tool calls linked with their results.  All calls and results here are made up for the tests."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meteolake.llm.chat_format import canonical_json, link_tool_calls, schema_fault

CALLS = "conv_id long, call_id string, after string, turn int, tool string, arguments string, content string, depth int"
RESULTS = "conv_id long, call_id string, turn int, content string, tool string"
TOOLS = {
    "find": {"required": ["q"], "additionalProperties": False,
             "properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "in": {"enum": ["web", "mail"]}}},
    "free": {},
}


def link_all(spark, calls, results):
    return link_tool_calls(spark.createDataFrame([(*c, "x", 1) for c in calls], CALLS),
                           spark.createDataFrame([(*r, "x") for r in results], RESULTS), TOOLS).collect()


def link(spark, calls, results):
    """The rows of calls by identifier; results with rows of their own are left to ``link_all``."""
    found = [r for r in link_all(spark, calls, results) if "arguments" in json.loads(r["message"])]
    by_id = {(r["conv_id"], r["call_id"]): r for r in found}
    assert len(by_id) == len(found)
    return by_id


def test_order_results_and_canonical_json(spark):
    found = link(spark, [(1, "b", "a", 1, "find", '{"q": "y",  "n": 2}'), (1, "a", None, 5, "find", '{"n":1,"q":"é\\n"}'),
                         (1, "c", "b", 0, "free", "{}"), (2, "a", "gone", 0, "free", '{"z":{"b":1,"a":[1, 2]}}')],
                 [(1, "a", 6, "first"), (1, "a", 7, "later"), (1, "b", 2, None), (1, "c", 3, 'say "hi"'),
                  (2, "a", 1, ""), (2, "orphan", 1, "x")])
    assert {k: r["depth"] for k, r in found.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): 0}
    assert all(r["has_result"] and r["fault"] is None for r in found.values())
    assert found[1, "b"]["message"] == '{"arguments":{"n":2,"q":"y"},"id":"b","name":"find"}'
    assert json.loads(found[1, "a"]["message"]) == {
        "arguments": {"n": 1, "q": "é\n"}, "id": "a", "name": "find", "result": "first"}
    assert found[2, "a"]["message"] == '{"arguments":{"z":{"a":[1,2],"b":1}},"id":"a","name":"free","result":""}'


def test_faults(spark):
    cases = {
        "ok": ("find", '{"q":"x","in":"web"}', None),
        "text": ("find", "not json", "arguments are no object"),
        "null": ("free", None, "arguments are no object"),
        "list": ("free", "[1]", "arguments are no object"),
        "missing": ("find", '{"n":1}', "q is missing"),
        "type": ("find", '{"q":1}', "q is no string"),
        "nulltype": ("find", '{"q":null}', "q is no string"),
        "half": ("find", '{"q":"x","n":1.5}', "n is no integer"),
        "enum": ("find", '{"q":"x","in":"fax"}', "in is not a permitted value"),
        "more": ("find", '{"q":"x","z":1}', "unknown argument"),
        "tool": ("other", "{}", "unknown tool"),
        "notool": (None, "{}", "unknown tool"),
    }
    found = link(spark, [(1, name, None, 0, tool, arguments) for name, (tool, arguments, _) in cases.items()],
                 [(1, name, 1, "r") for name in cases])
    assert {name: found[1, name]["fault"] for name in cases} == {name: fault for name, (_, _, fault) in cases.items()}
    assert all(json.loads(r["message"])["result"] == "r" for r in found.values())


def test_cycles_repeats_missing_results_and_missing_identifiers(spark):
    rows = link_all(spark, [(1, "a", "b", 0, "free", "{}"), (1, "b", "a", 1, "free", "{}"), (1, "c", "a", 2, "free", "{}"),
                         (1, "self", "self", 3, "free", "{}"), (1, "d", None, 4, "free", '{"x":1}'),
                         (1, "d", None, 9, "free", '{"x":2}'), (1, None, None, 5, "free", "{}"),
                         (None, "e", None, 6, "free", "{}")], [(1, None, 1, "r"), (1, "a", 1, "r")])
    assert sorted((str(r["conv_id"]), str(r["call_id"]), r["turn"], r["has_result"], r["fault"]) for r in rows) == [
        ("1", "None", 1, True, "no identifier"), ("1", "None", 5, False, "no identifier"),
        ("1", "a", 0, True, "calls form a cycle"), ("1", "b", 1, False, "calls form a cycle"),
        ("1", "c", 2, False, "calls form a cycle"), ("1", "d", 4, False, "no result"),
        ("1", "d", 9, False, "repeated identifier"), ("1", "self", 3, False, "calls form a cycle"),
        ("None", "e", 6, False, "no identifier")]
    assert [json.loads(r["message"])["arguments"] for r in sorted(rows, key=lambda r: r["turn"])
            if r["call_id"] == "d"] == [{"x": 1}, {"x": 2}]


def test_no_call_and_no_result_is_lost(spark):
    calls = [(1, "a", None, 0, "free", '{"x":1}'), (1, "a", None, 0, "free", '{"x":2}'), (1, "b", "a", 2, "free", "{}"),
             (1, "b", "a", 2, "free", "{}"), (1, None, "b", None, None, "{}")]
    results = [(1, "a", 1, "one"), (1, "b", 3, "two"), (1, "b", 3, "two"), (1, "b", 4, "three"), (1, "z", 5, "four"),
               (1, None, None, "five"), (1, "y", 6, None)]
    rows = link_all(spark, calls, results)
    assert sorted((r["message"], r["depth"], r["has_result"], r["fault"]) for r in rows) == sorted([
        ('{"arguments":{"x":1},"id":"a","name":"free","result":"one"}', 0, True, "repeated identifier"),
        ('{"arguments":{"x":2},"id":"a","name":"free","result":"one"}', 0, True, "repeated identifier"),
        ('{"arguments":{},"id":"b","name":"free","result":"two"}', 1, True, None),
        ('{"arguments":{}}', 2, False, "no identifier"),
        ('{"id":"b","result":"three"}', None, True, "repeated identifier"),
        ('{"id":"z","result":"four"}', None, True, "result without a call"),
        ('{"id":"y"}', None, True, "result without a call"),
        ('{"result":"five"}', None, True, "no identifier")])


def test_long_chain(spark):
    found = link(spark, [(1, str(n), str(n - 1), 0, "free", "{}") for n in range(40)], [])
    assert all(r["depth"] == int(r["call_id"]) for r in found.values())


def test_empty_tables(spark):
    assert link(spark, [], []) == {}


def test_equal_numbers_are_written_alike(spark):
    cases = {
        "100": ["100", "1e2", "100.0", "1.0E+2", "10000e-2"], "0": ["0", "-0", "0.0", "-0e0", "0e5"],
        "-1.5": ["-1.5", "-1.50", "-15e-1"], "0.00000012": ["0.00000012", "1.2e-7", "12E-8"],
        "1" + "0" * 25: ["1e25", "1" + "0" * 25], '{"a":[7,"1.0E5 \\" 2.0",0.5],"b":{"c":null}}':
            ['{"b": {"c": null}, "a": [7e0, "1.0E5 \\" 2.0", 5e-1]}'], None: ["", "{", "01"]}
    rows = [(text, wanted) for wanted, texts in cases.items() for text in texts]
    found = spark.createDataFrame(rows, "text string, wanted string").select(
        "text", "wanted", canonical_json(F.col("text")).alias("found")).collect()
    assert [r for r in found if r.found != r.wanted] == []


def test_long_strings_are_kept(spark):
    text = json.dumps({"n": 0, "q": 'a "quoted" \\ 1.0 ' * 50_000}, separators=(",", ":"))
    doubled = text.replace('"n":0', '"n":0e1')
    assert spark.createDataFrame([(doubled,)], "t string").select(canonical_json(F.col("t"))).first()[0] == text


SCHEMA = {
    "type": "object", "description": "made up for the test", "required": ["q", "it's"], "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1, "maxLength": 3}, "it's": {"type": ["integer", "null"], "minimum": 1},
        "e": {"enum": [1, "1", None, [2.0]]}, "x": {"maximum": 10, "exclusiveMinimum": -1},
        "o": {"type": "object", "required": ["k"], "properties": {"k": {"type": "number"}}, "additionalProperties": False},
        "l": {"type": "array", "items": {"type": "object", "properties": {"n": {"type": "integer"}}}},
    },
}


def is_valid(value, schema) -> bool:
    """The same rules in plain Python; numbers are read as Decimal, so that their values are exact."""
    number = isinstance(value, Decimal)
    types = {"string": isinstance(value, str), "number": number, "integer": number and value == int(value),
             "null": value is None, "boolean": isinstance(value, bool), "array": isinstance(value, list),
             "object": isinstance(value, dict)}
    wanted = schema.get("type", list(types))
    checks = [any(types[t] for t in ([wanted] if isinstance(wanted, str) else wanted))]
    if "enum" in schema:
        checks.append(any(type(value) is type(c) and value == c for c in read(json.dumps(schema["enum"]))))
    if number:
        checks += [value >= schema.get("minimum", value), value <= schema.get("maximum", value),
                   value > schema.get("exclusiveMinimum", value - 1)]
    if isinstance(value, str):
        checks.append(schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)))
    if isinstance(value, list):
        checks += [is_valid(item, schema.get("items", {})) for item in value]
    if isinstance(value, dict):
        fields = schema.get("properties", {})
        checks += [key in value for key in schema.get("required", [])]
        checks += [is_valid(value[key], rule) for key, rule in fields.items() if key in value]
        checks.append(schema.get("additionalProperties", True) or value.keys() <= fields.keys())
    return all(checks)


def read(text: str):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def test_schemas_match_plain_python(spark):
    pick = random.Random(5)
    atoms = ['""', '"a"', '"1"', '"long"', "1", "1.0", "1e1", "0", "-1", "10.5", "2", "1.5e1", "null", "true", "[]", "{}",
             "[2]", "[2e0]", '{"k":1.5}', '{"k":"1"}', '{"k":1,"m":2}', '[{"n":1.0},{}]', '[{"n":1},{"n":1.5}]', "[1]"]
    good = {"q": ['"a"', '"abc"'], "it's": ["1", "1e1", "null"], "e": ["1.0", "[2]", "null"], "x": ["10", '"a"', "0.5"],
            "o": ['{"k":1.5}', '{"k":2}'], "l": ["[]", '[{"n":1.0},{}]']}
    texts = []
    for _ in range(600):
        fields = {key: pick.choice(choices if pick.random() < 0.85 else atoms) for key, choices in good.items()
                  if pick.random() < (0.95 if key in ("q", "it's") else 0.5)}
        if pick.random() < 0.05:
            fields["more"] = "1"
        texts.append("{" + ",".join(f"{json.dumps(k)}:{v}" for k, v in fields.items()) + "}")
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", schema_fault(F.col("t"), SCHEMA).alias("fault")).collect()
    wrong = [r for r in found if (r.fault is None) != is_valid(read(r.t), SCHEMA)]
    assert wrong == []
    assert 100 < sum(r.fault is None for r in found) < 500


def test_a_rule_that_cannot_be_checked_is_refused(spark):
    for rule in ({"pattern": "^a"}, {"properties": {"a": {"format": "date"}}}, {"additionalProperties": {"type": "string"}}):
        with pytest.raises(ValueError, match="can't check"):
            schema_fault(F.lit("{}"), rule)
