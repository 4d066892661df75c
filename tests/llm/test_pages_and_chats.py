"""URL rules and word splitting, and conversations with tool calls, on small made-up rows."""

from __future__ import annotations

import json

from flightlake.llm.tool_chats import argument_error, format_tool_chats
from flightlake.llm.url_filter import judge_urls


def test_urls(spark):
    urls = [
        "http://A.Example.NET/en/x?q#f",
        "https://example.net",
        "http://example.com/de/1#top",
        "http://x.org/fr/?a",
        "http://bigcasinowin.org/en/a",
        "http://quietgarden.org/en/b",
        "http://notexample.com/de/1",
        "no address",
        None,
    ]
    html = "<p>big casino win quiet garden big casino win quiet garden</p>"
    rows = [(k, u, html) for k, u in enumerate(urls)] + [(k, f"http://quietgarden.org/en/{k}", html) for k in range(20, 60)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [found[k] for k in range(9)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("example.net", "", None, "allow"),
        ("example.com", "/de/1", "example.com/de/", "block"),
        ("x.org", "/fr/", "org/fr/", "allow"),
        ("bigcasinowin.org", "/en/a", None, "block"),
        ("quietgarden.org", "/en/b", None, "allow"),
        ("notexample.com", "/de/1", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_tool_chats(spark):
    """The chat turns, calls and results are made up for the test."""
    odd = ['{"n": 1, "s": "\\ud800"}', '{"n": 1, "s": ' + "[" * 200_000 + "]" * 200_000 + "}", '{"n": NaN}', '{"n": 1, "s": 1e999}', '{"n": 1, "t": null}', None, '{"n": 1, "t": 2}']
    messages = spark.createDataFrame([(1, 0, "user", "hé"), (1, 1, "assistant", None), (1, None, None, "x")], "conv_id bigint, turn bigint, role string, text string")
    calls = [
        (1, 1, "b", "get", '{"n": 2, "a": "é"}', ["a"]),
        (1, 1, "a", "get", '{"n": 1}', None),
        (1, 1, "c", "get", '{"n": "x"}', []),
        (1, 1, "d", "get", '{"n": 1}', ["e"]),
        (1, 1, "e", "get", '{"n": 1}', ["d"]),
        (1, 1, "f", "get", '{"n": 1}', []),
        *((2, 1, f"odd {k}", "get", arguments, []) for k, arguments in enumerate(odd)),
    ]
    calls = spark.createDataFrame(calls, "conv_id bigint, turn bigint, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, k, f"r{k}") for k in "abcdeg"] + [(2, f"odd {k}", "r") for k in range(7)], "conv_id bigint, call_id string, content string")
    schema = {"get": {"properties": {"n": {"type": "integer"}, "t": {"type": ["string", "null"]}}, "required": ["n"]}}
    found = {r.call_id: r for r in format_tool_chats(messages, calls, results, schema).where("call_id IS NOT NULL").collect()}
    assert [(k, found[k].depth, found[k].error) for k in sorted(found) if k in "abcdefg"] == [
        ("a", 0, None),
        ("b", 1, None),
        ("c", 0, "n is not integer"),
        ("d", None, "needs a call that never ends"),
        ("e", None, "needs a call that never ends"),
        ("f", 0, "no result"),
        ("g", None, "no call"),
    ]
    assert found["b"].message == '{"call":{"arguments":{"a":"é","n":2},"id":"b","name":"get"},"result":"rb","role":"tool"}'
    assert [found[f"odd {k}"].error for k in range(7)] == [
        None,
        "arguments are nested too deeply",
        "arguments are not JSON",
        "arguments hold a number that is too large",
        None,
        "arguments are not JSON",
        "t is not string or null",
    ]
    assert json.loads(found["odd 0"].message)["call"]["arguments"]["s"] == "\ud800"
    assert json.loads(found["a"].message)["result"] == "ra"
    assert argument_error([], {}) and argument_error({}, None) and argument_error({"n": True}, schema["get"])
