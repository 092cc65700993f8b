"""Graph, similarity, sketch and classifier jobs against brute-force versions."""

import re
import time
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.functions.text import hashtags
from tidepool.operators import graph, similarity, sketches
from tidepool.plans import jobs
from tidepool.sources.tables import read_table


def posts_of(spark, data_dir, tables="sf0.01"):
    return read_table(spark, f"{data_dir}/{tables}", "curated_posts")


def edges_of(df):
    rows = df.select("author_id", "in_reply_to_user_id").collect()
    return [(a, b) for a, b in rows if a is not None and b is not None and a != b]


def test_components_match_union_find(spark, data_dir):
    posts = posts_of(spark, data_dir, "odd")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges_of(posts):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expect = {}
    for vs in members.values():
        least = min(vs, key=int)
        for v in vs:
            expect[v] = (least, len(vs))
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in graph.connected_components(posts).collect()}
    assert got == expect


def test_pagerank_matches_power_iteration(spark, data_dir):
    posts = posts_of(spark, data_dir, "odd")
    w = defaultdict(int)
    for a, b in edges_of(posts):
        w[(a, b)] += 1
    verts = sorted({v for e in w for v in e})
    ix = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[ix[b], ix[a]] += c
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {x["user_id"]: x["rank"] for x in graph.pagerank(posts).collect()}
    assert set(got) == set(verts)
    assert max(abs(got[v] - r[ix[v]]) for v in verts) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-8


def _norm_words(t):
    t = unicodedata.normalize("NFC", t).lower()
    return [w for w in re.split(r"[\t\n\x0b\x0c\r\x85\s]+", t) if w != ""]


def test_near_duplicates_against_all_pairs(spark, data_dir):
    base = posts_of(spark, data_dir, "sf0.01").select("id", "text").where("text IS NOT NULL")
    texts = [r["text"] for r in base.limit(40).collect()]
    # Made-up near copies: one word changed, case and spacing changed, an exact copy.
    extra = []
    for i, t in enumerate(texts[:30]):
        words = t.split(" ")
        if len(words) > 12:
            words[-1] = "changed"
        extra.append((f"9{i:05d}a", " ".join(words)))
        extra.append((f"9{i:05d}b", "  " + t.upper() + " "))
        extra.append((f"9{i:05d}c", t))
    df = base.unionByName(spark.createDataFrame(extra, "id string, text string"))
    rows = [(r["id"], r["text"]) for r in df.collect()]
    sh = {}
    for i, t in rows:
        w = _norm_words(t)
        if len(w) >= 3:
            sh[i] = {" ".join(w[k:k + 3]) for k in range(len(w) - 2)}
    ids = sorted(sh)
    truth = {}
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = sh[ids[x]], sh[ids[y]]
            s = len(a & b) / len(a | b)
            if s >= 0.7:
                truth[(ids[x], ids[y])] = s
    got = {(r["id_a"], r["id_b"]): r["sim"] for r in similarity.near_duplicate_pairs(df).collect()}
    assert all(a < b for a, b in got)
    assert all(got[p] >= 0.7 and abs(got[p] - truth[p]) < 1e-12 for p in got)
    strong = [p for p, s in truth.items() if s >= 0.8]
    assert len(strong) > 30
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_texts_of_posts_are_split_once(spark):
    # Splitting long texts anew for each shingle would take minutes.
    text = " ".join(f"w{i}" for i in range(20_000))
    df = spark.createDataFrame([("1", text), ("2", text + " end")], "id string, text string")
    start = time.monotonic()
    assert [(r["id_a"], r["id_b"]) for r in similarity.near_duplicate_pairs(df).collect()] == [("1", "2")]
    assert time.monotonic() - start < 60


def test_sketches_within_bounds(spark, data_dir):
    posts = posts_of(spark, data_dir, "sf0.1")
    exact = {r["day"]: r["a"] for r in posts.where("created_at IS NOT NULL").groupBy(
        F.to_date("created_at").alias("day")).agg(F.countDistinct("author_id").alias("a")).collect()}
    for r in sketches.approx_distinct_authors_daily(posts).collect():
        assert abs(r["est_authors"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    likes = defaultdict(list)
    for r in posts.where("created_at IS NOT NULL AND like_count IS NOT NULL").select(
            F.to_date("created_at").alias("d"), "like_count").collect():
        likes[r["d"]].append(r["like_count"])
    for r in sketches.approx_like_quantiles(posts).collect():
        vals = likes[r["day"]]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n
    tags = posts.select(F.explode(hashtags("text"))
                        .alias("h")).groupBy("h").count().collect()
    total = sum(r["count"] for r in tags)
    counts = {r["h"]: r["count"] for r in tags}
    heavy = {r["hashtag"]: r["est_posts"] for r in sketches.approx_heavy_hashtags(posts).collect()}
    assert {h for h, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[h] >= 0.005 * total and abs(e - counts[h]) <= 0.001 * total for h, e in heavy.items())
