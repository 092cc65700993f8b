"""Ranked search, masked releases and widened posts against plain computations on rows made up for the tests."""

import hashlib
import hmac
import json
import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.operators import search
from tidepool.plans import analytics, jobs, release, staged
from tidepool.schemas import CURATED_POSTS

TEXTS = ["Covid vacina hoje", "covid covid covid e mais nada aqui", "VACINA", "vacina", "não há", "não", None, "", "́ !", "leito 12 leito",
         "a covid, a vacina; a fila " * 3]
SEARCHES = ["covid vacina", "NÃO", "covid covid", "12", "nothing here", "", "covid vacina"]


def plain_words(text):
    runs = re.findall(r"[^\W_]+", re.sub("́ ", " ", unicodedata.normalize("NFC", text or "").lower()))
    return [w for w in runs if w]


def test_search_ranks_like_a_plain_scan(spark, work_dir):
    posts = {f"p{i}": plain_words(t) for i, t in enumerate(TEXTS)}
    frame = spark.createDataFrame([(f"p{i}", t, "x") for i, t in enumerate(TEXTS)], "id string, text string, word string")
    search.write_word_index(frame, f"{work_dir}/index")
    filled = [w for w in posts.values() if w]
    mean = sum(map(len, filled)) / len(filled)
    want = []
    for asked in dict.fromkeys(SEARCHES):
        scores = Counter()
        for w in set(plain_words(asked)):
            n = sum(w in p for p in filled)
            for i, p in posts.items():
                if f := p.count(w):
                    scores[i] += math.log(1 + (len(filled) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(p) / mean))
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:3]
        want += [(asked, r, i, pytest.approx(-s, abs=2e-6)) for r, (s, i) in enumerate(best, 1)]
    got = search.ranked_search(spark, f"{work_dir}/index", SEARCHES, 3).collect()
    assert sorted(map(tuple, got)) == sorted(want, key=lambda r: r[:2]) and len(want) == 9
    search.write_word_index(frame.limit(0), f"{work_dir}/none")
    assert search.ranked_search(spark, f"{work_dir}/none", SEARCHES).count() == 0


def test_release_masks_people_and_links_but_keeps_them_connected(spark):
    def key(x):
        return hmac.new(b"made-up", x.encode(), hashlib.sha256).hexdigest()

    texts = ["hi @Ana_1 and @ana_1, see HTTPS://x.org/@bob now", "@@bob@nobody @ @é", None, "", "mail me@bob.org @\u212aim"]
    posts = spark.createDataFrame([(f"p{i}", t, None, "u1", "p0", [None, "u2"][i % 2], 1, 2, 3, None, None) for i, t in enumerate(texts)],
                                  "id string, text string, created_at timestamp_ntz, author_id string, conversation_id string, "
                                  "in_reply_to_user_id string, like_count long, quote_count long, reply_count long, "
                                  "processed_at string, updated_at timestamp_ntz")
    users = spark.createDataFrame([("u2", "ANA_1  "), ("u10", "ana_1"), ("u3", "bob"), ("u4", None), ("u5", "kim")], "id string, username string")
    out = release.research_release(posts, users, "made-up")
    got = {r["post_key"]: r for r in out.collect()}
    ana, bob = key("u10"), key("u3")
    want = [f"hi @{ana} and @{ana}, see [link] now", f"@@{bob}@unknown @ @é", None, "", f"mail me@{bob}.org @\u212aim"]
    assert [got[key(f"p{i}")]["text"] for i in range(5)] == want
    assert {(r["author_key"], r["conversation_key"]) for r in got.values()} == {(key("u1"), key("p0"))}
    assert got[key("p1")]["reply_to_key"] == key("u2") and got[key("p0")]["reply_to_key"] is None
    assert "made-up" not in out._jdf.queryExecution().toString()


def test_retweets_come_from_the_merged_version(spark):
    def page(*sightings):
        return json.dumps({"data": [{"id": i, "text": t, "public_metrics": {"like_count": n, **({} if r is None else {"retweet_count": r})}}
                                    for i, t, n, r in sightings]})

    lines = spark.createDataFrame([
        ("b1", page(("p1", "x", 5, 70), ("p2", "x", 1, 3))), ("b2", page(("p1", "x", 2, 9), ("p1", "x", 3, 8), ("p1", "x", 3, None))),
        ("b2", page(("p3", "x", 1, None))), ("b2", "{broken")], "exported_date string, body string")
    rows = [("p1", "b2"), ("p2", "b2"), ("p3", "b2"), ("p4", None)]
    posts = spark.createDataFrame(rows, "id string, processed_at string")
    once = staged.with_retweet_counts(posts, lines)
    assert {r["id"]: r["retweet_count"] for r in once.collect()} == {"p1": 8, "p2": None, "p3": None, "p4": None}
    again = staged.with_retweet_counts(once, lines)
    assert again.columns == once.columns and set(again.collect()) == set(once.collect())


def test_widened_posts_keep_every_row(spark, data_dir, work_dir):
    tables = f"{data_dir}/sf0.001"
    wide = jobs.add_retweet_counts(spark, tables, work_dir=work_dir)
    posts = spark.read.parquet(f"{tables}/curated_posts.parquet").select(*CURATED_POSTS.names)
    assert wide.drop("retweet_count").exceptAll(posts).count() == 0 and wide.count() == posts.count()
    assert wide.where("retweet_count is not null").count() > 0


def test_sentiments_add_up_per_hashtag(spark):
    posts = spark.createDataFrame([("1", "#A #a x", "2024-01-01"), ("2", "#a #b", "2024-01-01"), ("3", "#a", None), ("4", None, "2024-01-02")],
                                  "id string, text string, day string").withColumn("created_at", F.expr("cast(day as timestamp_ntz)")).drop("day")
    felt = spark.createDataFrame([("1", "positive"), ("2", "negative"), ("3", "neutral"), ("4", "neutral")], "id string, sentiment string")
    got = {tuple(r)[1:] for r in analytics.hashtag_sentiment_daily(posts, felt).collect()}
    assert got == {("a", 2, 1, 0, 1), ("b", 1, 1, 0, 0)}
