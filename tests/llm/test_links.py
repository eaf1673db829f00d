"""URL rules, tool calls and embeddings against plain statements of their rules."""

import json

import numpy as np

from coverlake.llm import chat, embeddings, url_filters


def test_url_rules(spark):
    urls = {
        1: None, 2: "no scheme", 3: "http://a.NET/x?y", 4: "https://www.example.net/en/1", 5: "https://example.net/enough", 6: "http://example.com/de/",
        7: "http://xexample.com/de/", 8: "ftp://b.org/fr/a/b#c", 9: "http://net", 10: "http://é.org/fr/?://x.net/", 11: "http://" + "a." * 3000 + "net/" + "b/" * 3000}
    rows = url_filters.judge_urls(spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, host string"), spark.sql(url_filters.RULES)).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {
        1: (None, "allow"), 2: (None, "allow"), 3: ("net/", "block"), 4: ("example.net/en/", "allow"), 5: ("net/", "block"), 6: ("example.com/de/", "block"),
        7: (None, "allow"), 8: ("org/fr/", "allow"), 9: (None, "allow"), 10: ("org/fr/", "allow"), 11: ("net/", "block")}
    assert {(r.host, r.path) for r in rows if r.page_id in (1, 2, 3, 9)} == {("", ""), ("a.net", "/x"), ("net", "")}


def test_tool_calls(spark):
    """Calls and results are made up for this test."""
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', []), (1, 2, "b", "add", '{"x": "1"}', ["a", "gone"]), (1, 3, "c", "none", "{}", ["b"]),
        (1, 4, "d", "add", "[1]", ["e"]), (1, 5, "e", "add", '{"x": 1, "y": 1.5, "z": 0}', ["d"]), (1, 9, "a", "add", "{}", []), (2, 1, None, "add", "{}", None)],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "a", "4"), (1, "x", "5")], "conv_id long, call_id string, text string")
    parameters = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in chat.link_tool_calls(calls, results, parameters).collect()}
    assert {i: (r.step, r.problems) for i, r in rows.items()} == {
        "a": (0, []), "b": (1, ["missing y", "x is not of type integer"]), "c": (2, ["unknown tool"]), "d": (None, ["not an object", "circular"]),
        "e": (None, ["unknown z", "y is not of type integer", "circular"])}
    assert rows["a"].json == json.dumps({"arguments": {"x": 1, "y": 2}, "id": "a", "name": "add", "result": "3"}, sort_keys=True, separators=(",", ":"))


def test_embeddings(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    vectors = centres[rng.integers(0, 40, 900)] + rng.standard_normal((900, 16)) * rng.choice([0.0, 0.1, 0.3, 1.0], (900, 1))
    rows = [(i + 1, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(900, dtype=bool)
    links = np.array([found[i + 1].n_links for i in range(900)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.98 * near.sum() > 1000
    assert all(found[2000 + i].n_links == 0 and found[2000 + i].kept for i in range(len(odd)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0]), (2, [1.0, 2.0, 3.0, 4.1]), (3, [5.0, 1.0, 1.0]), (4, [5.0, 1.0, 1.1]), (5, [5.0, 1.0, 1.0]), (6, [1.0, 2.0]), (7, None)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7)}
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
