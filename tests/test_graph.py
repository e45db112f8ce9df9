"""Transmission graph operators against plain-Python breadth-first search and union-find."""

from __future__ import annotations

from collections import defaultdict, deque

import random

import pytest

from epistar.operators import graph
from epistar.operators.graph import (
    approx_reachable,
    chain_generations,
    connected_components,
    strongly_connected,
    top_sources,
    transmission_edges,
)
from epistar.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from epistar.workspace import read_table

# Made-up patient links: a chain, a fan-out, a cycle reachable from a root, a cycle with no
# root, lower case and padded sources, free text, a self-edge and a repeated edge.
LINKS = [
    ("P2", "P1"), ("P3", "P2"), ("P4", "P3"),
    ("P5", "P1, P2"), ("P6", "p1"), ("P7", " P1 "),
    ("P8", "P20"), ("P20", "P8"), ("P8", "P4"),
    ("P30", "P31"), ("P31", "P30"),
    ("P40", "Travel history"), ("P41", "P41"), ("P2", "P1"),
]


def _reports(spark, links):
    rows = []
    for i, (patient, source) in enumerate(links):
        v = dict.fromkeys(REPORT_COLUMNS)
        v.update(entry_id=i, patientnumber=patient, contractedfromwhichpatient=source)
        rows.append(tuple(v[c] for c in REPORT_COLUMNS))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _edges_by_hand(links):
    edges = set()
    for dst, text in links:
        for piece in (text or "").split(","):
            src = piece.strip().upper()
            if src.startswith("P") and src[1:].isdigit() and src != dst.strip().upper():
                edges.add((src, dst.strip().upper()))
    return edges


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in list(parent):
        groups[find(n)].add(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _generations(edges):
    nodes = {n for e in edges for n in e}
    out = defaultdict(set)
    has_in = {b for _, b in edges}
    for a, b in edges:
        out[a].add(b)
    gen = {n: 0 for n in nodes if n not in has_in}
    queue = deque(gen)
    while queue:
        n = queue.popleft()
        for m in out[n]:
            if m not in gen:
                gen[m] = gen[n] + 1
                queue.append(m)
    return {n: gen.get(n) for n in nodes}


def test_edges(spark):
    got = {tuple(r) for r in transmission_edges(_reports(spark, LINKS)).collect()}
    assert got == _edges_by_hand(LINKS)


def test_components_match_union_find(spark):
    comps = connected_components(transmission_edges(_reports(spark, LINKS)))
    got = {r["node"]: (r["cluster"], r["size"]) for r in comps.collect()}
    assert got == _components(_edges_by_hand(LINKS))


def test_generations_match_bfs(spark):
    gens = chain_generations(transmission_edges(_reports(spark, LINKS)))
    got = {r["node"]: r["generation"] for r in gens.collect()}
    want = _generations(_edges_by_hand(LINKS))
    assert got == want
    assert got["P30"] is None and got["P20"] == 5


def test_on_real_tables_against_brute_force(spark, small_tables):
    reports = read_table(spark, small_tables, "case_reports")
    raw = [(r["patientnumber"], r["contractedfromwhichpatient"]) for r in
           reports.where("patientnumber IS NOT NULL").select("patientnumber", "contractedfromwhichpatient").collect()]
    edges = _edges_by_hand(raw)
    got_edges = transmission_edges(reports)
    assert {tuple(r) for r in got_edges.collect()} == edges
    comps = {r["node"]: (r["cluster"], r["size"]) for r in connected_components(got_edges).collect()}
    assert comps == _components(edges)
    gens = {r["node"]: r["generation"] for r in chain_generations(got_edges).collect()}
    assert gens == _generations(edges)
    counts = defaultdict(int)
    for a, _ in edges:
        counts[a] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["patient"], r["infected"]) for r in top_sources(got_edges).orderBy("rank").collect()]
    assert got == want


def _reachable(edges):
    """Nodes that paths lead to, for each source of an edge."""
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    found = {}
    for start in list(out):
        seen, queue = set(), [start]
        while queue:
            for node in out.get(queue.pop(), ()):
                if node not in seen:
                    seen.add(node)
                    queue.append(node)
        found[start] = seen
    return found


def _random_edges(seed, nodes, count):
    rng = random.Random(seed)
    return {(f"P{a}", f"P{b}") for a, b in ((rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)) if a != b}


@pytest.mark.parametrize("edges", [_random_edges(1, 60, 80), _random_edges(2, 200, 210), _random_edges(3, 30, 90), _edges_by_hand(LINKS), set()])
def test_loops_and_reach_match_search(spark, edges):
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    behind = _reachable(edges)
    loops = {a: {b for b in seen if a in behind.get(b, ())} for a, seen in behind.items()}
    want = {a: (min(loop), len(loop)) for a, loop in loops.items() if len(loop) > 1}
    assert {r["node"]: (r["loop"], r["size"]) for r in strongly_connected(df).collect()} == want
    assert {r["node"]: r["reachable"] for r in approx_reachable(df).collect()} == {a: len(seen - {a}) for a, seen in behind.items()}


def test_sketched_reach_is_close(spark):
    edges = _random_edges(4, 3000, 4200)
    got = {r["node"]: r["reachable"] for r in approx_reachable(spark.createDataFrame(sorted(edges), "src string, dst string"), 9).collect()}
    behind = {a: len(seen - {a}) for a, seen in _reachable(edges).items()}
    assert got.keys() == behind.keys() and max(behind.values()) > 1000
    assert all(got[a] == n for a, n in behind.items() if n < 100) and all(abs(got[a] - n) < 0.2 * n for a, n in behind.items() if n)


def test_clusters_of_a_chain_write_a_small_multiple_of_it(spark, monkeypatch):
    written = []

    def counted(write):
        def count(*args):
            written.append((result := write(*args)).count())
            return result

        return count

    monkeypatch.setattr(graph, "materialize", counted(graph.materialize))
    monkeypatch.setattr(graph.Rounds, "write", counted(graph.Rounds.write))
    chain = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    found = graph.connected_components(chain).collect()
    assert len(found) == 2001 and {tuple(r)[1:] for r in found} == {(0, 2001)}
    assert sum(written) < 9 * 2000


def test_clusters_keep_nodes_that_only_meet_themselves(spark):
    edges = spark.createDataFrame([("a", "a"), ("c", "b"), ("b", "b")], "src string, dst string")
    assert {tuple(r) for r in graph.connected_components(edges).collect()} == {("a", "a", 1), ("b", "b", 2), ("c", "b", 2)}


def test_loops_are_joined_without_broadcasts(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
    loops = graph.strongly_connected(edges)
    assert "Broadcast" not in loops._jdf.queryExecution().toString()
    assert {tuple(r) for r in loops.collect()} == {("a", "a", 2), ("b", "a", 2)}
