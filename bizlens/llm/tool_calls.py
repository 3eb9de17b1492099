"""Training records of tool calls: linked, ordered, validated and written canonically.

Calls and results of a conversation meet by call identifier in a hash join,
after each side has been reduced to one row per identifier.  A call may use
the result of another by the string `$result:ID` anywhere in its arguments, so
calls are placed in rounds: first those that need nothing, then those whose
needs are all placed.  Sorting by (level, turn, call_id) gives an order in
which every call comes after those it needs, without collecting a conversation
anywhere.  Arguments are checked against the tool's JSON schema, and a record
is JSON with sorted keys, no spaces and shortest numbers.

Defined results: of several calls or results with one identifier the earliest
counts, ties go to the smaller text.  A call without a result has status
`unanswered`, a result without a call `orphan`, and calls that need each other
in a circle, or need one that does, `cyclic` and no level.  A need that names
no call is an error of the arguments.  Arguments without canonical JSON are an
error too and stay in the record as text.  Rows without conversation or identifier
are left out.  Empty tables give an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.tables import map_arrow, save

KEY = ["conv_id", "call_id"]
NEED = r'"\$result:([^"\\]+)"'
KINDS = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; whole numbers have no fraction."""

    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() else x

    return json.dumps(plain(value), ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def has_kind(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        return (isinstance(value, (int, float)) and not isinstance(value, bool)
                and (kind == "number" or isinstance(value, int) or value.is_integer()))
    return isinstance(value, KINDS[kind])


def schema_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """What breaks the schema: type, enum, minimum, maximum, properties, required,
    additionalProperties and items are checked.  References to results fit anywhere."""
    if isinstance(value, str) and value.startswith("$result:"):
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_kind(value, kind) for kind in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    errors = [f"{at}: not one of the choices"] if "enum" in schema and value not in schema["enum"] else []
    if has_kind(value, "number"):
        errors += [f"{at}: too small"] * (value < schema.get("minimum", value))
        errors += [f"{at}: too large"] * (value > schema.get("maximum", value))
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in sorted(value.items()):
            if k in known:
                errors += schema_errors(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for k, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{k}]")]
    return errors


def read_arguments(text: str | None) -> object:
    """Parsed arguments; ValueError for what has no canonical JSON.

    That is text which is no JSON, NaN, numbers beyond the largest double, halves of a character
    pair, and lists or objects nested too deeply.
    """

    def refuse(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(text or "", parse_constant=refuse)
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, level of all calls that no circle holds up."""
    needs = calls.select(*KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(NEED), 1)))
                         .alias("need"))
    # A need that names no call is reported with the arguments and doesn't hold up its call.
    open_needs = save(needs.join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]),
                      "call-needs")
    placed = save(calls.select(*KEY).join(open_needs, KEY, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    levels, level = placed, 0
    while not open_needs.isEmpty():
        done = placed.select("conv_id", F.col("call_id").alias("need"))
        left = save(open_needs.join(done, ["conv_id", "need"], "left_anti"), "call-needs")
        level += 1
        placed = save(open_needs.select(*KEY).distinct().join(left, KEY, "left_anti")
                      .withColumn("level", F.lit(level)), "call-levels")
        if placed.isEmpty():
            break
        levels, open_needs = levels.unionByName(placed), left
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Per call: conv_id, level, turn, call_id, name, status, errors, record.

    calls: conv_id, turn, call_id, name, arguments (JSON).  results: conv_id,
    turn, call_id, content.  tools: the JSON schema of each tool's arguments.
    """
    named = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    calls = save(calls.where(named).groupBy(*KEY).agg(F.min(F.struct("turn", "name", "arguments")).alias("call"))
                 .select(*KEY, "call.*"), "calls")
    results = results.where(named).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    needs = calls.select(*KEY, F.explode(F.regexp_extract_all("arguments", F.lit(NEED), 1)).alias("need"))
    unmet = (needs.join(known, ["conv_id", "need"], "left_anti")
             .groupBy(*KEY).agg(F.sort_array(F.collect_set("need")).alias("unmet")))
    joined = (calls.withColumn("called", F.lit(True)).join(results, KEY, "full")
              .join(call_levels(calls), KEY, "left").join(unmet, KEY, "left"))
    status = (F.when(F.col("called").isNull(), "orphan").when(F.col("level").isNull(), "cyclic")
              .when(F.col("result").isNull(), "unanswered").otherwise("linked"))
    rows = joined.select("conv_id", "level", F.coalesce("turn", "result.turn").cast("long").alias("turn"),
                         "call_id", "name", status.alias("status"), "arguments", "result.content",
                         F.coalesce("unmet", F.array().cast("array<string>")).alias("unmet"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, records = [], []
            for row in batch.select(["call_id", "name", "status", "arguments", "content", "unmet"]).to_pylist():
                found = [f"$result:{need}: no such call" for need in row["unmet"]]
                record = {"id": row["call_id"], "result": row["content"]}
                if row["status"] != "orphan":
                    record |= {"name": row["name"], "arguments": row["arguments"]}
                    try:
                        record["arguments"] = read_arguments(row["arguments"])
                    except ValueError:
                        found.append("$: not JSON")
                    else:
                        found += (schema_errors(record["arguments"], tools[row["name"]]) if row["name"] in tools
                                  else ["no such tool"])
                errors.append(found)
                records.append(canonical(record))
            yield pa.record_batch([*batch.columns[:6], pa.array(errors, pa.list_(pa.string())),
                                   pa.array(records, pa.string())],
                                  [*batch.schema.names[:6], "errors", "record"])

    return map_arrow(rows, write, "conv_id long, level int, turn long, call_id string, name string, "
                                  "status string, errors array<string>, record string")
