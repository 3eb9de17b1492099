"""Tool calls made up for the test: links, order, validation and canonical JSON."""

import json
import random

import pytest

from bizlens.llm.tool_calls import canonical, link_tool_calls, schema_errors

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, level string"
RESULTS = "conv_id long, turn long, call_id string, content string"
TOOLS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                 "properties": {"a": {"type": "number"}, "b": {"type": "integer", "minimum": 2}}}}


@pytest.fixture(scope="module")
def linked(spark):
    calls = [(1, 1, "x", "add", '{"b": 3.0, "a": 1.50}', ""), (1, 3, "y", "add", '{"a": "$result:x"}', ""),
             (1, 2, "z", "add", '{"a": "$result:y"}', ""), (1, 9, "x", "add", '{"a": 9}', ""),
             (2, 1, "p", "add", '{"a": "$result:q"}', ""), (2, 2, "q", "add", '{"a": "$result:p"}', ""),
             (2, 3, "r", "add", '{"a": "$result:none", "c": 1}', ""), (3, 1, "s", "mul", "{", ""),
             (3, 2, "t", None, None, ""), (None, 1, "u", "add", "{}", ""), (3, 1, None, "add", "{}", "")]
    results = [(1, 2, "x", "late"), (1, 2, "x", "early"), (1, 4, "y", None), (4, 1, "x", "nobody asked")]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS)
    return {(r.conv_id, r.call_id): r for r in found.collect()}


def test_links_and_order(linked):
    assert {k: (r.level, r.status) for k, r in linked.items()} == {
        (1, "x"): (0, "linked"), (1, "y"): (1, "linked"), (1, "z"): (2, "unanswered"),
        (2, "p"): (None, "cyclic"), (2, "q"): (None, "cyclic"), (2, "r"): (0, "unanswered"),
        (3, "s"): (0, "unanswered"), (3, "t"): (0, "unanswered"), (4, "x"): (None, "orphan")}


def test_records_and_errors(linked):
    assert linked[1, "x"].record == '{"arguments":{"a":1.5,"b":3},"id":"x","name":"add","result":"early"}'
    assert linked[1, "x"].errors == linked[1, "y"].errors == []
    assert linked[2, "r"].errors == ["$result:none: no such call", "$.c: unknown"]
    assert linked[3, "s"].errors == linked[3, "t"].errors == ["$: not JSON"]


def test_random_calls_equal_a_plain_walk(spark):
    pick, calls, answered, needs = random.Random(8), [], set(), {}
    for key in [(conv, k) for conv in range(30) for k in range(12)]:
        needs[key] = pick.sample(range(14), pick.choice([0, 0, 1, 1, 2]))  # there are no calls 12 and 13
        arguments = json.dumps({"a": [f"$result:{n}" for n in needs[key]]})
        calls.append((*key, str(key[1]), "any", arguments, ""))
        if pick.random() < 0.7:
            answered.add(key)
    results = [(conv, k, str(k), "done") for conv, k in answered]
    levels = {}
    while placed := {(c, k): 1 + max((levels[c, n] for n in own if n < 12), default=-1) for (c, k), own in needs.items()
                     if (c, k) not in levels and all((c, n) in levels for n in own if n < 12)}:
        levels |= placed
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), {"any": {}})
    assert {(r.conv_id, int(r.call_id)): (r.level, r.status, len(r.errors)) for r in found.collect()} == {
        key: (levels.get(key), "cyclic" if key not in levels else "linked" if key in answered else "unanswered",
              sum(n > 11 for n in own)) for key, own in needs.items()}


@pytest.mark.parametrize("text", ['{"a": 1e999}', '{"a": "\\ud800"}', "[" * 5000 + "]" * 5000, '{"a": NaN}',
                                  '{"a": ' + "9" * 5000 + "}"])
def test_arguments_without_canonical_json_cost_no_record(spark, text):
    calls = spark.createDataFrame([(1, 1, "x", "add", text, ""), (1, 2, "y", "add", '{"a": 1}', "")], CALLS)
    rows = {r.call_id: r for r in link_tool_calls(calls, spark.createDataFrame([], RESULTS), TOOLS).collect()}
    assert rows["x"].errors == ["$: not JSON"] and json.loads(rows["x"].record)["arguments"] == text
    assert rows["y"].errors == []


def test_very_long_whole_numbers():
    value = int("9" * 400)
    assert schema_errors({"a": 1, "b": value}, TOOLS["add"]) == [] and canonical(value) == str(value)


def test_schemas():
    assert schema_errors({"b": 1}, TOOLS["add"]) == ["$.a: missing", "$.b: too small"]
    assert schema_errors({"a": True}, TOOLS["add"]) == ["$.a: not number"]
    assert schema_errors([1, "x"], {"type": "array", "items": {"enum": [1]}}) == ["$[1]: not one of the choices"]
    assert canonical({"é": [1.0, None], "a": {"c": 1, "b": "x y"}}) == '{"a":{"b":"x y","c":1},"é":[1,null]}'


def test_empty_tables(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), TOOLS).count() == 0
