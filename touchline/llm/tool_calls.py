"""Link the tool calls of conversations with their results, in an order that training can use."""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.session import shared_dir

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "number": (int, float), "integer": int, "null": type(None)}
#: The most calls of one conversation that a single task orders.
MOST_IN_TASK = 50_000


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spaces."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def problem(value: Any, schema: dict, at: str = "$") -> str | None:
    """The first way in which a value breaks a JSON schema: type, enum, limits, required, known and item values."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{at}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not a listed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, part in sorted(value.items()):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if found := problem(part, known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        for i, part in enumerate(value):
            if found := problem(part, schema.get("items", {}), f"{at}[{i}]"):
                return found
    return None


def _order(call_ids: list[str], turns: list[int], needs: list[list[str]]) -> list[tuple[int, int] | None]:
    """The place of each call of one conversation, as a turn and a step within it; None for circular ones."""
    at = {call: i for i, call in enumerate(call_ids)}
    users: list[list[int]] = [[] for _ in call_ids]
    waiting = [0] * len(call_ids)
    for i, wanted in enumerate(needs):
        for need in {at[n] for n in wanted or () if n in at}:
            users[need].append(i)
            waiting[i] += 1
    places = [(turn, 0) for turn in turns]
    ready = [i for i, n in enumerate(waiting) if not n]
    for i in ready:
        turn, step = places[i]
        for user in users[i]:
            places[user] = max(places[user], (turn, step + 1))
            waiting[user] -= 1
            if not waiting[user]:
                ready.append(user)
    return [None if n else place for n, place in zip(waiting, places)]


def _places(conversations: pa.Array) -> pa.Array:
    rows = []
    for calls in conversations.to_pylist():
        found = _order(*([c[name] for c in calls] for name in ("call_id", "turn", "needs")))
        rows.append([{"call_id": c["call_id"], "turn": p and p[0], "step": p and p[1]} for c, p in zip(calls, found)])
    kind = pa.struct([("call_id", pa.string()), ("turn", pa.int64()), ("step", pa.int32())])
    return pa.array(rows, pa.list_(kind))


def _order_in_rounds(calls: DataFrame) -> DataFrame:
    """The same places for conversations too long for one task: a round for each link of their longest chain."""
    key = ["conv_id", "call_id"]
    place = F.struct("turn", F.lit(0).alias("step"))
    order = calls.select(*key, "size", place.alias("place"), F.lit(False).alias("circular")).checkpoint()
    needs = calls.select(*key, F.explode(F.array_distinct("needs")).alias("need"))
    needs = needs.join(order.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]).checkpoint()
    moving = not order.isEmpty()
    while moving:
        before = order.select("conv_id", F.col("call_id").alias("need"), F.col("place").alias("earlier"), F.col("circular").alias("stuck"))
        latest = needs.join(before, ["conv_id", "need"]).groupBy(key).agg(F.max("earlier").alias("latest"), F.max("stuck").alias("stuck"))
        after = F.struct(F.col("latest.turn").alias("turn"), (F.col("latest.step") + 1).alias("step"))
        late = ~F.col("circular") & F.coalesce(F.col("latest") >= F.col("place"), F.lit(False))
        # Without a circle, no call has as many steps before it as its conversation has calls.
        circular = F.col("circular") | F.coalesce("stuck", F.lit(False)) | (late & (F.col("latest.step") + 1 >= F.col("size")))
        moved = late | (circular != F.col("circular"))
        place = F.when(late, after).otherwise(F.col("place")).alias("place")
        order = order.join(latest, key, "left").select(*key, "size", place, circular.alias("circular"), moved.alias("moved")).checkpoint()
        moving = not order.where("moved").isEmpty()
    placed = [F.when(~F.col("circular"), F.col(f"place.{part}")).alias(part) for part in ("turn", "step")]
    return order.select(*key, *placed)


def order_calls(calls: DataFrame, *, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """The place of every call among those of its conversation: conv_id, call_id, turn and step.

    A conversation of up to `most_in_task` calls is ordered by one task, a longer
    one by joins over all tasks; both give the same places.
    """
    sizes = calls.groupBy("conv_id").agg(F.count("call_id").alias("size"))
    turn = F.coalesce("turn", F.lit(0)).cast("long").alias("turn")
    sized = calls.select("conv_id", "call_id", turn, "needs").join(sizes, "conv_id").checkpoint()
    whole = sized.where(F.col("size") <= most_in_task).groupBy("conv_id")
    whole = whole.agg(F.collect_list(F.struct("call_id", "turn", "needs")).alias("calls"))
    places = arrow_udf(_places, "array<struct<call_id:string,turn:bigint,step:int>>")
    placed = whole.select("conv_id", F.explode(places("calls")).alias("place")).select("conv_id", "place.*")
    long = sized.where(F.col("size") > most_in_task)
    return placed if long.isEmpty() else placed.union(_order_in_rounds(long))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its result and its place in the conversation.

    `calls`: conv_id, call_id, turn, name, arguments (JSON), needs (ids of the
    calls whose results it uses). `results`: conv_id, call_id, turn, content.
    `tools`: name, schema (JSON). Further columns are left out.

    Columns: conv_id, call_id, name, order_turn and order_step (sorted by them,
    then by id, each call follows those it needs), problem (null if the
    arguments fit the schema), result (of the earliest turn; null if there is
    none) and record (call and result as canonical JSON). Of calls with the same
    id the earliest counts. Calls without id or conversation are dropped, as
    nothing can refer to them. Needs that don't exist are ignored. Calls that
    need each other in a circle, and those that need such calls, have no order.
    """
    shared_dir(calls.sparkSession)
    key = ["conv_id", "call_id"]
    named = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(key)
    calls = named.agg(F.min(F.struct("turn", "name", "arguments", "needs")).alias("call")).select(*key, "call.*")
    results = results.groupBy(key).agg(F.min(F.struct("turn", "content")).alias("result")).select(*key, "result.content")
    order = order_calls(calls).select(*key, F.col("turn").alias("order_turn"), F.col("step").alias("order_step"))

    @arrow_udf("struct<problem:string,record:string>")
    def check(call_id: pa.Array, name: pa.Array, arguments: pa.Array, schema: pa.Array, content: pa.Array) -> pa.Array:
        rows = []
        for call, tool, given, expected, result in zip(*(c.to_pylist() for c in (call_id, name, arguments, schema, content))):
            try:
                value = json.loads(given or "")
                found = problem(value, json.loads(expected)) if expected else "unknown tool"
            except ValueError:
                value, found = given, "arguments are not JSON"
            rows.append({"problem": found, "record": canonical({"id": call, "name": tool, "arguments": value, "result": result})})
        return pa.array(rows, pa.struct([("problem", pa.string()), ("record", pa.string())]))

    tools = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    # Calls and results meet by a hash of their ids; each task holds the results of its own share of ids.
    rows = calls.join(results.hint("shuffle_hash"), key, "left").join(order.hint("shuffle_hash"), key, "left").join(tools, "name", "left")
    rows = rows.withColumn("checked", check.asNondeterministic()("call_id", "name", "arguments", "schema", "content"))
    return rows.select(*key, "name", "order_turn", "order_step", "checked.problem", F.col("content").alias("result"), "checked.record")
