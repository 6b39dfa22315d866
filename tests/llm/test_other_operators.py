"""Vectors, chats, URL lists and graphs against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmetrics.functions import sizing
from cabmetrics.llm import chats, graphs, near_vectors, url_lists


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3), (900, 901), (901, 900)]
    got = {r.node: r.component for r in graphs.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 500 for i in range(500, 540)} | {900: 900, 901: 900}


def test_shortened_chains_settle_at_once(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(901, 900)], "a long, b long").coalesce(1)
    monkeypatch.setattr(graphs, "MAX_PASSES", 1)
    got = {r.node: r.component for r in graphs.connected_components(graphs.shortened_links(links)).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_VECTORS", 40)  # so that one group spans several tiles
    random = np.random.default_rng(2)
    centre = random.normal(size=16)
    rows = [(i, (centre + random.normal(0, 0.09, 16)).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, random.normal(size=16).tolist(), 0) for i in range(50)] + [(300, rows[0][1], 0), (301, rows[0][1], None)]
    rows += [(302, None, 0), (303, [0.0] * 16, 0), (304, [1.0, None] * 8, 0), (305, [float("nan")] * 16, 0), (306, [], 0), (307, [1.0], 0)]
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[2] is not None and r[0] < 302]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in good], [r[2] for r in good]) & ~np.eye(len(good), dtype=bool)
    links = [(good[i][0], good[j][0]) for i, j in zip(*np.nonzero(linked), strict=True)]
    want = {r[0]: r[0] for r in rows}
    for _ in range(20):
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    count = {r[0]: 0 for r in rows} | {r[0]: int(n) for r, n in zip(good, linked.sum(1), strict=True)}
    assert got == {i: (count[i], want[i], want[i] == i) for i in want}


@pytest.mark.parametrize("usual_passes", [64, 10_000])
def test_pairs_in_a_crowded_label_are_found(spark, monkeypatch, usual_passes):
    monkeypatch.setattr(near_vectors, "USUAL_PASSES", usual_passes)  # the larger one leaves all to the passes
    random = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    rows = unit(np.sqrt(0.88) * unit(random.normal(size=64)) + np.sqrt(0.12) * unit(random.normal(size=(3000, 64))))
    aside = random.normal(size=(500, 64))
    aside = unit(aside - (aside * rows[:500]).sum(1, keepdims=True) * rows[:500])
    rows = np.concatenate((rows, 0.981 * rows[:500] + np.sqrt(1 - 0.981**2) * aside))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.component_id for r in near_vectors.near_vectors(table).collect()}
    assert sum(got[3000 + i] != got[i] for i in range(500)) == 0


def test_chats_of_all_layouts_and_back(spark):
    # made-up chat turns with what looks like turn marks
    tricky = "\\<|end|>\n <\\| </turn> é"
    schema = "id int, messages array<struct<role:string,content:string,name:string>>, instruction string, input string, output string, prompt string, response string, chat string"
    rows = [
        (1, [("user", tricky, None), ("assistant", tricky, "n"), ("assistant", None, None)], None, None, None, None, None, "x"),
        (2, None, "do", None, "done", None, None, None),
        (3, None, "do", "it", "done", None, None, None),
        (4, None, None, None, None, "ask", tricky, None),
        (5, None, "only", None, None, None, None, None),
        (6, [], None, None, None, None, None, None),
    ]
    made = chats.format_chats(chats.canonical_turns(spark.createDataFrame(rows, schema)))
    out = made.select("id", chats.read_chat(F.col("formatted")).alias("turns"), chats.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    got = {r.id: (None if r.turns is None else [tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    assert got == {
        1: ([("user", tricky), ("assistant", tricky), ("assistant", "")], tricky),
        2: ([("user", "do"), ("assistant", "done")], "done"),
        3: ([("user", "do\n\nit"), ("assistant", "done")], "done"),
        4: ([("user", "ask"), ("assistant", tricky)], tricky),
        5: (None, None),
        6: ([], ""),
    }


@pytest.mark.parametrize("page_column", ["page_id", "host"])
def test_captures_meet_the_entry_of_their_time(spark, page_column):
    entries = [("a.org", "bad", "2024-01-10"), ("a.org", None, "2024-02-10"), ("A.org", "worse", "2024-03-10"), ("x.a.org", "fine", "2024-03-15"), (None, "bad", "2024-01-01")]
    pages = [("http://a.org/1", "2024-01-09"), ("http://a.org", "2024-01-10"), ("https://u@X.a.org:8/?q", "2024-02-09"), ("http://a.org/", "2024-02-10"), ("http://x.a.org/", "2024-04-01"), ("http://ba.org/", "2024-04-01"), ("junk", "2024-04-01"), (None, None)]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(pages)], f"{page_column} int, url string, fetched_at string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    listed = spark.createDataFrame(entries, "host string, verdict string, dated string").withColumn("dated", F.col("dated").cast("timestamp"))
    got = {r[page_column]: r.verdict for r in url_lists.judge_captures(captures, listed).collect()}
    assert got == {0: "unlisted", 1: "bad", 2: "bad", 3: "unlisted", 4: "fine", 5: "unlisted", 6: "unlisted", 7: "unlisted"}


def test_group_sizes_are_learned_without_moving_members(spark):
    """Each pair of a group meets in one tile, and the members are not shuffled for it."""
    members = spark.createDataFrame([(g, i) for g, n in enumerate((1, 5, 40)) for i in range(n)], "g long, id long")
    tiles = graphs.group_tiles(members, ["g"], "id", F.lit(1), 10)
    assert "SortMergeJoin" not in (plan := tiles._jdf.queryExecution().executedPlan().toString()) and "hashpartitioning(g" not in plan
    met = {}
    for r in tiles.collect():
        met.setdefault((r.g, r.tile.low, r.tile.high), []).append((r.id, r.block))
    pairs = [(g, a, b) for (g, low, high), own in met.items() for a, x in own for b, y in own if a < b and (low == high or x != y)]
    assert sorted(pairs) == [(g, a, b) for g, n in enumerate((1, 5, 40)) for a in range(n) for b in range(a + 1, n)]


def test_joins_with_more_keys_than_may_be_broadcast(spark, monkeypatch):
    """The same rows as from plain joins, and only rows that may match are moved."""
    table = spark.range(0, 5000).selectExpr("if(id % 50 = 0, null, id) as id", "repeat('x', 9) as text")
    keys = spark.range(0, 20000, 7).selectExpr("id", "id * 2 as twice")
    joined, left = (sorted(map(str, df.collect())) for df in (table.join(keys, "id"), table.join(keys, "id", "left_anti")))
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 10)
    assert sorted(map(str, sizing.join_few(table, keys, "id").collect())) == joined
    assert sorted(map(str, sizing.drop_few(table, keys.select("id"), "id").collect())) == left
    possible = sizing._possible_matches(table, keys, "id").where("possible").count()
    assert len(joined) <= possible < len(joined) + 100
