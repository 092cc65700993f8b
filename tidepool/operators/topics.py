"""Find topics in short texts without labels.

Each post belongs to one topic, and a topic is a distribution over words.
Giving every post to the topic that makes its words likeliest, and counting
words anew, raises the mutual information between topics and words in each
round.  Posts start in topics dealt by a hash of their ids, so a run can be
repeated.  Only word counts per topic leave the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import words
from tidepool.session import write_and_read

#: Words in at least this share of posts count; with some twelve such words a post, there are at most twelve hundred.
MIN_SHARE = 0.01
ROUNDS = 20
#: Rounds end when one adds less information than this.
GAIN = 0.0005


@dataclass
class Topics:
    posts: DataFrame          # id, topic
    words: DataFrame          # topic, posts, words: its size and most telling words
    information: float        # between topics and words, in nats


def information(counts: np.ndarray) -> float:
    """Mutual information, in nats, of a table of how often each topic holds each word."""
    if not counts.sum():
        return 0.0
    joint = counts / counts.sum()
    alone = joint.sum(1, keepdims=True) * joint.sum(0, keepdims=True)
    some = joint > 0
    return float((joint[some] * np.log(joint[some] / alone[some])).sum())


def _frequent_words(posts: DataFrame) -> list[str]:
    counts = posts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [r["word"] for r in counts.where(F.col("n") >= MIN_SHARE * posts.count()).orderBy("word").collect()]


def _likeliest(counts: np.ndarray):
    """A function from lists of word numbers to the topic that makes them likeliest (the first one without words)."""
    smooth = counts + 0.01
    likelihood = np.log(smooth / smooth.sum(1, keepdims=True)).T

    @F.pandas_udf("int")
    def topic(found: pd.Series) -> pd.Series:
        return found.map(lambda w: int(likelihood[w].sum(0).argmax()) if len(w) else 0).astype("int32")

    return topic


def find_topics(posts: DataFrame, k: int = 10) -> Topics:
    """Sort posts (id, text) into ``k`` topics learnt from their texts.

    Posts with null texts or without frequent words go to topic 0.
    """
    posts, _ = write_and_read(posts.select("id", F.coalesce(words("text"), F.array().cast("array<string>")).alias("words")), "post-words")
    vocabulary = _frequent_words(posts)
    numbers = F.create_map(*[F.lit(x) for i, w in enumerate(vocabulary) for x in (w, i)]) if vocabulary else None
    found = F.filter(F.transform("words", lambda w: F.try_element_at(numbers, w)), lambda n: n.isNotNull()) if vocabulary \
        else F.array().cast("array<int>")
    posts, _ = write_and_read(posts.select("id", found.alias("words")), "post-word-numbers")

    def count(topic) -> np.ndarray:
        table = np.zeros((k, len(vocabulary)))
        rows = (posts.select(topic.alias("topic"), "words").select("topic", F.explode("words").alias("word"))
                .groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n")).collect())
        for t, w, n in rows:
            table[t, w] = n
        return table

    topic = F.pmod(F.xxhash64("id"), F.lit(k)).cast("int")
    counts = count(topic)
    reached = information(counts)
    for _ in range(ROUNDS):
        topic = _likeliest(counts)("words")
        counts = count(topic)
        before, reached = reached, information(counts)
        if reached - before < GAIN:
            break
    sorted_posts, _ = write_and_read(posts.select("id", topic.alias("topic")), "post-topics")
    # A word tells most about a topic if it adds most to the information.
    share = counts / max(counts.sum(), 1)
    alone = share.sum(1, keepdims=True) * share.sum(0, keepdims=True)
    telling = share * np.log(np.maximum(share, 1e-12) / np.maximum(alone, 1e-12))
    top = [(t, [vocabulary[w] for w in np.argsort(-telling[t], kind="stable")[:15] if telling[t, w] > 0]) for t in range(k)]
    sizes = sorted_posts.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    described = posts.sparkSession.createDataFrame(top, "topic int, words array<string>")
    described = described.join(sizes, "topic", "left").select("topic", F.coalesce("posts", F.lit(0)).alias("posts"), "words")
    return Topics(sorted_posts, described, reached)
