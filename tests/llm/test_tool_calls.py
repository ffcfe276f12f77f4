import json
import random

from touchline.llm.tool_calls import link_tool_calls, order_calls, problem

# All calls, tools and results here are made up for the tests.
CALLS = "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>"


def test_calls_link_follow_what_they_need_and_are_checked(spark):
    calls = [
        (1, "a", 1, "add", '{"y": 2, "x": 1}', ["b", "zz"]), (1, "b", 5, "add", '{"x": "1"}', ["c"]), (1, "c", 7, "add", "{", None),
        (1, "b", 9, "add", '{"x": 9}', None), (2, "a", 1, "none", "{}", ["b"]), (2, "b", 1, "add", None, ["a"]), (None, "a", 1, "add", "{}", None), (3, None, 1, "add", "{}", None),
    ]
    results = [(1, "a", 8, "late"), (1, "a", 6, "é"), (9, "a", 1, "no call")]
    schema = '{"type":"object","properties":{"x":{"type":"integer"}},"required":["x"]}'
    tools = spark.createDataFrame([("add", schema), ("add", schema)], "name string, schema string")
    frames = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    rows = link_tool_calls(*frames, tools).collect()
    assert len(rows) == 5
    first = sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.order_turn, r.order_step, r.call_id))
    assert [(r.call_id, r.problem, r.result) for r in first] == [("c", "arguments are not JSON", None), ("b", "$.x: not integer", None), ("a", None, "é")]
    assert first[2].record == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"é"}'
    assert {(r.call_id, r.order_turn) for r in rows if r.conv_id == 2} == {("a", None), ("b", None)}
    assert link_tool_calls(frames[0].limit(0), frames[1], tools).count() == 0


def test_long_chains_logged_in_reverse_have_an_order(spark):
    calls = [(1, f"c{i}", 50 - i, "add", "{}", [f"c{i - 1}"]) for i in range(24)] + [(2, "a", 1, "add", "{}", ["b"]), (2, "b", 1, "add", "{}", ["a"]), (2, "c", 1, "add", "{}", ["b"])]
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), results, spark.createDataFrame([("add", "{}")], "name string, schema string")).collect()
    ordered = sorted((r.order_turn, r.order_step, int(r.call_id[1:])) for r in rows if r.conv_id == 1)
    assert [i for _, _, i in ordered] == list(range(24))
    assert {r.order_turn for r in rows if r.conv_id == 2} == {None}


def test_schema_rules():
    schema = json.loads('{"type":"object","additionalProperties":false,"properties":{"a":{"type":"array","items":{"enum":[1,2]}},"n":{"type":["number","null"],"maximum":3}}}')
    assert problem({"a": [1, 2], "n": None}, schema) is None
    assert problem({"a": [1, 3]}, schema) == "$.a[1]: not a listed value"
    assert problem({"b": 1}, schema) == "$.b: unknown"
    assert problem({"n": 4}, schema) == "$.n: out of range" and problem({"n": True}, schema) == "$.n: not number or null"


def test_both_ways_to_order_equal_a_search_by_hand(spark):
    rng = random.Random(3)
    calls = []
    for conv in range(40):
        n = rng.randint(1, 12)
        for i in range(n):
            # Mostly earlier ids, so that some conversations have circles and some don't.
            wanted = [f"c{rng.randrange(n) if rng.random() < 0.1 else rng.randrange(i + 1) - 1}" for _ in range(rng.randint(0, 3))]
            calls.append((conv, f"c{i}", rng.choice([None, 1, 2, 3, 9]), "add", "{}", rng.choice([None, wanted, wanted])))
    turn = {(c[0], c[1]): c[2] or 0 for c in calls}
    needs = {(c[0], c[1]): {(c[0], n) for n in c[5] or []} & turn.keys() for c in calls}

    def place(call, path=()):
        if call in path:
            return None
        before = [place(n, (*path, call)) for n in needs[call]]
        return None if None in before else max([(turn[call], 0), *[(t, step + 1) for t, step in before]])

    expected = {call: place(call) or (None, None) for call in turn}
    frame = spark.createDataFrame(calls, CALLS)
    for most in (50_000, 6, 0):
        found = order_calls(frame, most_in_task=most).collect()
        assert len(found) == len(calls) and {(r.conv_id, r.call_id): (r.turn, r.step) for r in found} == expected
    assert (None, None) in expected.values() and len(set(expected.values())) > 8
