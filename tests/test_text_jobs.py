"""Topics, watch lists and labeling samples on texts made up for the tests."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.functions.text import matches_term
from tidepool.operators import topics, watchlist
from tidepool.plans import jobs, staged

TERMS = ["covid", "COVID", "covid longa", "#covid", "longa", "a.b", "a", "İzmir", "straße", "STRASSE", "ΣΟΦΟΣ", "σοφος", "\\E+", "!", "😷 x",
         "K", "x_1", "_", "..", "covid\n", "ſ", "i", None, ""]
TEXTS = ["Covid longa!", "#COVID", "covid19", "a.b c", "aab", "izmir İZMIR", "die Straße", "strasse", "ο σοφός σοφος", "x\\E+y", "!!", "😷 X",
         "Kelvin K k", "x_1 _", "...", "covid\nlonga", "S s", "I ı", None, "", "covid longa covid"]


def test_many_terms_find_what_each_finds_alone(spark):
    posts = spark.createDataFrame([(str(i), t, "x") for i, t in enumerate(TEXTS)], "id string, text string, term string")
    got = watchlist.tag_terms(posts, spark.createDataFrame([(t,) for t in TERMS + TERMS], "term string")).collect()
    want = [(t, r["id"]) for t in TERMS if t for r in posts.where(matches_term("text", t)).collect()]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 25
    assert watchlist.tag_terms(posts, spark.createDataFrame([], "term string")).count() == 0


def test_samples_do_not_depend_on_how_rows_are_divided(spark):
    posts = spark.range(500).select(F.concat(F.lit("p"), "id").alias("id"), F.when(F.col("id") > 3, "text").alias("text"),
                                    F.concat(F.lit("b"), F.col("id") % 3).alias("processed_at"))
    labels = spark.createDataFrame([("p5",), ("p5",), ("gone",)], "post_id string")
    small, large, other = (staged.labeling_sample(posts.repartition(parts), labels, n, seed).collect()
                           for parts, n, seed in ((1, 5, "1"), (7, 9, "1"), (3, 5, "2")))
    assert len(small) == 15 and set(small) == {r for r in large if r["rank"] <= 5} and set(small) != set(other)
    assert not {"p0", "p1", "p2", "p3", "p5"} & {r["id"] for r in staged.labeling_sample(posts, labels, 500, "1").collect()}
    assert "WindowGroupLimit" in staged.labeling_sample(posts, labels, 5, "1")._jdf.queryExecution().toString()


def test_topics_follow_the_words(spark):
    rng = np.random.default_rng(1)
    themes = [[f"{name}{chr(97 + i)}" for i in range(12)] for name in ("sport", "food", "music")]
    rows = [(str(i), " ".join(rng.choice(themes[i % 3], 6)) + " common") for i in range(900)]
    found = topics.find_topics(spark.createDataFrame([*rows, ("none", None), ("rare", "unheard")], "id string, text string"), 3)
    topic = {r["id"]: r["topic"] for r in found.posts.collect()}
    groups = [{topic[str(i)] for i in range(g, 900, 3)} for g in range(3)]
    assert sorted(map(len, groups)) == [1, 1, 1] and len(set.union(*groups)) == 3 and topic["none"] == 0 and len(topic) == 902
    assert {w[:3] for r in found.words.collect() for w in r["words"][:5]} == {"spo", "foo", "mus"}
    assert topics.find_topics(spark.createDataFrame([], "id string, text string")).posts.count() == 0


@pytest.mark.parametrize("tables", ["sf0.01"])
def test_topics_of_posts_tell_about_words(spark, data_dir, work_dir, tables):
    from tidepool.functions.text import words
    found = jobs.topic_model(spark, f"{data_dir}/{tables}", work_dir=work_dir)
    posts = jobs.latest_posts(spark, f"{data_dir}/{tables}")
    pairs = posts.join(found, "id").select("topic", F.explode(words("text")).alias("word")).groupBy("topic", "word").count().toPandas()
    table = pairs.pivot_table("count", "topic", "word", "sum", fill_value=0)
    table = table.loc[:, table.sum() >= 0.01 * posts.count()].to_numpy()
    joint = table / table.sum()
    split = np.outer(joint.sum(1), joint.sum(0))
    reached = (joint[joint > 0] * np.log((joint / split)[joint > 0])).sum()
    reported = json.loads(next(Path(work_dir, "metrics").glob("part-*")).read_text())["information"]
    assert reached > 0.6 and abs(reached - reported) < 1e-6 and found.count() == posts.count()
