"""Linking of tool calls with their results in chat transcripts.

Calls and results are joined by identifier, put into an order in which every call follows the one that it builds on,
checked against the schemas of the tools, and written as canonical JSON.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.sources.store import stored

# JSON schema types and the names that Spark gives the types of JSON values.
_NUMBER = "BIGINT|DECIMAL.*|DOUBLE|FLOAT"
_TYPE_NAMES = {
    "string": "STRING", "integer": _NUMBER, "number": _NUMBER, "boolean": "BOOLEAN", "array": "ARRAY<.*>",
    "object": "OBJECT<.*>", "null": "VOID",
}
# Schema keywords that describe a value without restricting it.
_REMARKS = {"title", "description", "default", "examples"}
_BOUNDS = {
    "minimum": lambda number, bound: number < bound, "maximum": lambda number, bound: number > bound,
    "exclusiveMinimum": lambda number, bound: number <= bound, "exclusiveMaximum": lambda number, bound: number >= bound,
}
# The parts of a JSON text: strings, numbers, and whatever is between them.
_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


def _plain_number(text: Column) -> Column:
    """A JSON number written without an exponent and without needless zeros."""
    exponent = F.coalesce(F.regexp_extract(text, "[eE](.*)", 1).try_cast("int"), F.lit(0))
    before, after = F.regexp_extract(text, "([0-9]+)", 1), F.regexp_extract(text, r"\.([0-9]+)", 1)
    point = F.length(before) + exponent
    # With enough zeros on both sides, the point falls between two digits.
    digits = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), before, after,
                      F.repeat(F.lit("0"), F.greatest(exponent - F.length(after), F.lit(0))))
    point = F.greatest(point, F.lit(1))
    whole = F.regexp_replace(F.substr(digits, F.lit(1), point), "^0+(?=[0-9])", "")
    rest = F.regexp_replace(F.substr(digits, point + 1), "0+$", "")
    value = F.concat(whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(text.startswith("-") & (value != "0"), F.concat(F.lit("-"), value)).otherwise(value)


def _canonical(value: Column) -> Column:
    """The text of a parsed JSON value.  Only numbers that Spark holds as doubles still have to be rewritten."""
    text = F.to_json(value)
    parts = F.transform(F.regexp_extract_all(text, F.lit(_PARTS), F.lit(0)),
                        lambda part: F.when(part.rlike("^-?[0-9]"), _plain_number(part)).otherwise(part))
    return F.when(text.rlike(r"[0-9]\.[0-9]+E|\.0"), F.array_join(parts, "")).otherwise(text)


def canonical_json(text: Column) -> Column:
    """The same JSON value with keys in order and without spaces; NULL if the text is not JSON.

    Equal numbers are written alike, without an exponent: ``1e2``, ``100.0`` and ``100`` all become ``100``.
    """
    return _canonical(F.try_parse_json(text))


def _field(value: Column, name: str) -> Column:
    """A field of a JSON object, or NULL if it has none of that name; JSON's own null is not NULL."""
    quote = '"' if "'" in name else "'"
    return F.try_variant_get(value, f"$[{quote}{name}{quote}]", "variant")


def _value_fault(value: Column, schema: dict, name: str = "") -> Column:
    """The first fault of a parsed JSON value, or NULL; ``name`` is the path to the value within the arguments."""
    unknown = schema.keys() - _REMARKS - _BOUNDS.keys() - {
        "type", "enum", "required", "properties", "additionalProperties", "items", "minLength", "maxLength"}
    if unknown or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"schema of {name or 'the arguments'}: can't check {sorted(unknown) or 'additionalProperties'}")
    kind, label = F.schema_of_variant(value), name or "arguments"

    def of_type(wanted: str) -> Column:
        fits = kind.rlike(f"^({_TYPE_NAMES[wanted]})$")
        return fits & ~F.contains(_canonical(value), F.lit(".")) if wanted == "integer" else fits

    faults = [F.lit(None).cast("string")]
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        faults.append(F.when(~reduce(or_, map(of_type, types)), f"{label} is no {' or '.join(types)}"))
    if "enum" in schema:
        permitted = [canonical_json(F.lit(json.dumps(choice))) for choice in schema["enum"]]
        faults.append(F.when(~_canonical(value).isin(*permitted), f"{label} is not a permitted value"))
    for keyword, beyond in _BOUNDS.items():
        if keyword in schema:
            number = F.when(of_type("number"), F.try_variant_get(value, "$", "double"))
            faults.append(F.when(beyond(number, F.lit(float(schema[keyword]))), f"{label} is out of range"))
    length = F.when(of_type("string"), F.length(F.try_variant_get(value, "$", "string")))
    if "minLength" in schema:
        faults.append(F.when(length < schema["minLength"], f"{label} is too short"))
    if "maxLength" in schema:
        faults.append(F.when(length > schema["maxLength"], f"{label} is too long"))

    inside = f"{name}." if name else ""
    fields = schema.get("properties", {})
    for key in schema.get("required", []):
        faults.append(F.when(of_type("object") & _field(value, key).isNull(), f"{inside}{key} is missing"))
    for key, rule in fields.items():
        field = _field(value, key)
        faults.append(F.when(field.isNotNull(), _value_fault(field, rule, inside + key)))
    if schema.get("additionalProperties") is False:
        known = F.array(*[F.lit(key) for key in fields]).cast("array<string>")
        more = F.size(F.array_except(F.json_object_keys(F.to_json(value)), known)) > 0
        faults.append(F.when(of_type("object") & more, f"unknown argument in {name}" if name else "unknown argument"))
    if "items" in schema:
        items = F.when(of_type("array"), F.try_variant_get(value, "$", "array<variant>"))
        found = F.transform(items, lambda item: _value_fault(item, schema["items"], f"{label}[]"))
        faults.append(F.get(F.filter(found, lambda fault: fault.isNotNull()), F.lit(0)))
    return F.coalesce(*faults)


def schema_fault(arguments: Column, schema: dict) -> Column:
    """The first fault of a JSON text under a tool's schema, or NULL if there is none.

    Understands ``type``, ``enum``, bounds of numbers and of the length of texts, ``required``, ``properties`` and
    ``items`` with schemas of their own, and ``additionalProperties`` as true or false.  Any other keyword that
    restricts values is refused with a ValueError, so that no rule is passed over.  A number without a fraction is an
    integer however it is written.
    """
    value = F.try_parse_json(arguments)
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT<"), F.lit(False))
    return F.when(~is_object, "arguments are no object").otherwise(_value_fault(value, schema))


def call_depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and depth: how many calls a call builds on, directly or over others; NULL within a cycle.

    Each round doubles the distance that a call looks back, so a chain of a thousand calls takes ten rounds and no
    task ever needs a whole conversation.
    """
    exists = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    jumps = stored(calls.select("conv_id", "call_id", "after").join(exists, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("up"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth")), "call-depths")
    n_open, bound = jumps.where("up IS NOT NULL").count(), jumps.count()
    reach = 1
    while n_open and reach <= bound:
        above = jumps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next_up"),
                             F.col("depth").alias("more"))
        jumps = stored(jumps.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next_up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
        n_open, reach = jumps.where("up IS NOT NULL").count(), reach * 2
    return jumps.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Link every tool call with its result.

    ``calls`` has conv_id, call_id, after (the call that it builds on, or NULL), turn, tool and arguments (JSON text);
    ``results`` has conv_id, call_id, turn and content; ``tools`` maps tool names to the schemas of their arguments.

    Returns one row for each call: conv_id, call_id, depth, turn, has_result, fault and message, the call and its result
    as canonical JSON.  Ordered by depth, turn and call_id, every call of a conversation follows the one that it
    builds on.  ``fault`` names the first thing that is wrong: no identifier, a repeated identifier, a cycle, an
    unknown tool, arguments that break the schema, or no result.

    No call and no result is left out; only rows that are equal in all these columns count once.  Of different calls
    with one identifier the earliest is the one that others build on, and the rest are repeats; if several share the
    earliest turn, all are repeats.  Each of them is linked with the earliest result.  Later results, results without
    an identifier and results without a call get rows of their own, with the turn of the result, no depth and a
    message without a call.  Other columns are ignored, and empty tables give no rows.

    Calls and results meet in a join on equal identifiers.  Spark hashes the results where their measured size allows
    it and sorts them otherwise.
    """
    ids = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    every_call = stored(calls.select(*ids, "turn", "after", "tool", "arguments").distinct(), "tool-calls")
    # Counted by turn first, so that the least struct also tells how many calls share the earliest turn.
    by_turn = every_call.where(named).groupBy(*ids, "turn").agg(
        F.count(F.lit(1)).alias("n"), F.min("after").alias("after"))
    firsts = stored(by_turn.groupBy(*ids).agg(F.min(F.struct("turn", "n", "after")).alias("c")).select(
        *ids, F.col("c.turn").alias("first_turn"), F.col("c.n").alias("n_first"), F.col("c.after").alias("after")),
        "first-calls")
    depths = call_depths(firsts).select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("builds"),
                                        F.col("depth").alias("depth_before"))

    result = F.struct("turn", "content")
    answers = results.where(named).groupBy(*ids).agg(F.min(result).alias("r"), F.max(result).alias("last"))
    linked = (every_call.join(firsts.drop("after"), ids, "left").join(depths, ["conv_id", "after"], "left")
              .join(answers.select(*ids, F.lit(True).alias("answered"), F.col("r.content").alias("content")), ids, "left")
              .withColumn("depth", F.when(F.col("builds"), F.col("depth_before") + 1).otherwise(F.lit(0).cast("long"))))

    arguments = F.coalesce("arguments", F.lit(""))
    repeated = (F.col("n_first") > 1) | ~F.col("turn").eqNullSafe(F.col("first_turn"))
    fault = F.when(~named, "no identifier").when(repeated, "repeated identifier").when(
        F.col("depth").isNull(), "calls form a cycle").when(
        ~F.coalesce(F.col("tool").isin(*tools), F.lit(False)), "unknown tool")
    for tool, schema in tools.items():
        fault = fault.when(F.col("tool") == tool, schema_fault(arguments, schema))
    fault = F.coalesce(fault, F.when(F.col("answered").isNull(), "no result"))
    parsed = F.coalesce(canonical_json(arguments), F.to_json(F.struct(arguments.alias("text"))))
    # Keys in alphabetical order; NULL fields are left out.
    rest = F.to_json(F.struct(F.col("call_id").cast("string").alias("id"), F.col("tool").alias("name"),
                              F.col("content").alias("result")))
    message = F.concat(F.lit('{"arguments":'), parsed, F.when(rest == "{}", "}").otherwise(
        F.concat(F.lit(","), F.substr(rest, F.lit(2)))))
    found = linked.select(*ids, "depth", "turn", F.col("answered").isNotNull().alias("has_result"),
                          fault.alias("fault"), message.alias("message"))

    several = answers.where(F.col("r") != F.col("last")).select(*ids, "r")
    loose = [
        (results.where(~named).select(*ids, "turn", "content").distinct(), "no identifier"),
        (answers.join(firsts, ids, "left_anti").select(*ids, "r.*"), "result without a call"),
        (results.join(several, ids).where(~result.eqNullSafe(F.col("r"))).select(*ids, "turn", "content").distinct(),
         "repeated identifier"),
    ]
    for rows, why in loose:
        found = found.unionByName(rows.select(
            *ids, F.lit(None).cast("long").alias("depth"), "turn", F.lit(True).alias("has_result"),
            F.lit(why).alias("fault"), F.to_json(F.struct(
                F.col("call_id").cast("string").alias("id"), F.col("content").alias("result"))).alias("message")))
    return found
