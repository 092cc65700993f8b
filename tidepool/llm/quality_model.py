"""Document quality from labels, corrected by what is known of the site and path it comes from.

1. Evidence: tokens (words, and the shapes words are written in) whose share
   differs between good and bad labelled documents give log-odds; a document's
   evidence is their sum over its distinct tokens.  Poor writing and toxic
   speech are judged apart, so that neat prose cannot outweigh an insult.
2. Each site's mean probability is shrunk towards the corpus mean, and each
   path's towards its site's, by an empirical Bayes prior: few documents say
   little about a site, many say much.
3. The path's posterior shifts the document's log-odds.

Only sums per site and path are shuffled, combined before the shuffle, so one
site may hold any share of the corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import write_and_read

#: The classifier is fitted on about this many labelled documents at most.
TRAINING_DOCS = 40_000
#: A token must occur in this many of them.
MIN_DOCS = 8
#: Tokens kept for each aspect: those that tell good from bad most surely.
MAX_TOKENS = 20_000
MIN_DEVIATION = 7.0
#: A document's own evidence is held within these log-odds.
MAX_EVIDENCE = 12.0

ASPECTS = ["well_written", "civil"]
LETTERS = re.compile(r"[^\W\d_]+")


def document_tokens(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, the shapes they are written in, and its length and repetition.

    Shapes look like ``=Aa``, ``=A!!``, ``=a***`` or ``=0``; ``=length7`` has 64
    to 127 words, and of ``=repeats3`` three tenths are repeats.
    """
    all_words = (text or "").split()
    words = set(all_words)
    shapes = {"=" + re.sub(r"[0-9]+", "0", re.sub(r"[a-zß-öø-ÿ]+", "a", re.sub(r"[A-ZÀ-ÖØ-Þ]+", "A", w)))[:12] for w in words}
    shapes |= {f"=length{len(all_words).bit_length()}", f"=repeats{10 - 10 * len(words) // max(len(all_words), 1)}"}
    return shapes.union(*(LETTERS.findall(w.lower()) for w in words))


def _tokens(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            tokens = pa.array([list(document_tokens(t)) for t in batch.column(2).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], [*ASPECTS, "tokens"])
    return docs.select(*ASPECTS, "text").mapInArrow(run, "well_written boolean, civil boolean, tokens array<string>")


def fit(docs: DataFrame, labels: DataFrame) -> list[tuple[float, dict[str, float]]]:
    """For each aspect, the prior log-odds that a document is good and the log-odds of each telling token.

    ``labels`` has doc_id, quality and toxic, 0 or 1; a missing one counts as
    good.  Of more than ``TRAINING_DOCS`` labelled documents, a fixed random
    share is used.  Copies of one text count once.
    """
    known = labels.select("doc_id", (F.coalesce("quality", F.lit(1)) == 1).alias("well_written"),
                          (F.coalesce("toxic", F.lit(0)) == 0).alias("civil")).distinct()
    share = min(1.0, TRAINING_DOCS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    t, _ = write_and_read(_tokens(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])), "training")
    counts = t.select(*ASPECTS, F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(a).alias(a) for a in ASPECTS])
    counts, _ = write_and_read(counts.where(F.col("n") >= MIN_DOCS), "tokens")
    n, *good = t.agg(F.count(F.lit(1)), *[F.count_if(a) for a in ASPECTS]).first()
    models = []
    for aspect, n_good in zip(ASPECTS, good, strict=True):
        n_bad = n - n_good
        prior = float(np.log((n_good + 1) / (n_bad + 1)))
        # Half a document is added to each side, so that a token unseen on one stays finite.
        g, b = (F.col(aspect) + 0.5) / (n_good + 1), (F.col("n") - F.col(aspect) + 0.5) / (n_bad + 1)
        p = (F.col("n") + 1) / (n + 2)
        deviation = F.abs(g - b) / F.sqrt(p * (1 - p) * (1 / (n_good + 1) + 1 / (n_bad + 1)))
        telling = (counts.select("token", F.log(g / b).alias("w"), deviation.alias("z")).where(F.col("z") > MIN_DEVIATION)
                   .orderBy(F.desc("z"), "token").limit(MAX_TOKENS))
        models.append((prior, {r["token"]: r["w"] for r in telling.collect()} if n_good and n_bad else {}))
    return models


def document_probability(docs: DataFrame, models: list[tuple[float, dict[str, float]]], carry: list[str]) -> DataFrame:
    """``carry`` columns of ``docs`` and ``p``: the classifier's probability that a document is good in every aspect."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for batch in batches:
            tokens = [document_tokens(t) for t in batch.column(len(carry)).to_pylist()]
            p = np.ones(len(tokens))
            for prior, weights in shared.value:
                odds = np.array([prior + sum(map(weights.__getitem__, t & weights.keys())) for t in tokens], dtype=float)
                p *= 1 / (1 + np.exp(-np.clip(odds, -MAX_EVIDENCE, MAX_EVIDENCE)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array(p)], [*carry, "p"])

    d = docs.select(*carry, "text")
    return d.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in d.schema.fields[:-1]) + ", p double")


def _shrunk(groups: DataFrame) -> Column:
    """Each group's mean, drawn towards the ``center`` of the larger group it belongs to.

    ``groups`` has ``n``, ``sum_p`` and ``sum_p2`` of its documents, and
    ``center``, ``raw_center`` and ``center_n``: the larger group's shrunk mean,
    plain mean and size.  The center
    counts as many documents as the groups' own differences around it leave
    unexplained: the less groups differ beyond chance, the more.
    """
    mean, n = F.col("sum_p") / F.col("n"), F.col("n")
    inside = groups.agg(F.sum(F.col("sum_p2") - F.col("sum_p") * mean), F.sum(n - 1)).first()
    within = max((inside[0] or 0.0) / max(inside[1] or 0, 1), 1e-6)
    # A group that is all of the larger one says nothing of how groups differ.
    beyond = (mean - F.col("raw_center")) ** 2 - within * (1 / n - 1 / F.col("center_n"))
    between = max(groups.where(n < F.col("center_n")).agg(F.avg(beyond)).first()[0] or 0.0, within * 1e-4)
    return (F.col("sum_p") + within / between * F.col("center")) / (n + within / between)


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang") -> DataFrame:
    """doc_id, document_p, site_p, path_p, quality and kept of every document.

    ``document_p`` is the classifier's probability, ``site_p`` and ``path_p``
    the shrunk posteriors of the document's site and of its path there,
    ``quality`` all of them combined, ``kept`` whether it is at least one half.

    Odd input: a null text has no tokens and gets the prior; null sites and
    paths are groups of their own; repeated rows are scored alike; without
    labels of both kinds an aspect adds only its prior; other columns are
    ignored.
    """
    models = fit(docs, labels)
    d = docs.select("doc_id", F.col(site).alias("site"), F.col(path).alias("path"), "text")
    scored, _ = write_and_read(document_probability(d, models, ["doc_id", "site", "path"]), "quality")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("sum_p"), F.sum(F.col("p") ** 2).alias("sum_p2")]
    paths, _ = write_and_read(scored.groupBy("site", "path").agg(*sums), "quality-paths")
    sites = paths.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "sum_p", "sum_p2")])
    total, n = sites.agg(F.sum("sum_p") / F.sum("n"), F.sum("n")).first()
    total = 0.5 if total is None else total
    sites = sites.withColumns({"center": F.lit(total), "raw_center": F.lit(total), "center_n": F.lit(n or 1)})
    sites = sites.select(F.col("site").alias("s"), _shrunk(sites).alias("site_p"), (F.col("sum_p") / F.col("n")).alias("raw_center"),
                         F.col("n").alias("center_n"))
    paths = paths.join(sites, F.col("site").eqNullSafe(F.col("s"))).withColumn("center", F.col("site_p"))
    paths = paths.select("s", F.col("path").alias("q"), "site_p", _shrunk(paths).alias("path_p"))

    def logit(p):
        p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(p / (1 - p))

    d = scored.join(paths, F.col("site").eqNullSafe(F.col("s")) & F.col("path").eqNullSafe(F.col("q")))
    odds = logit(F.col("p")) + logit(F.col("path_p")) - logit(F.lit(total))
    return (d.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", F.col("p").alias("document_p"), "site_p", "path_p", "quality",
                    (F.col("quality") >= 0.5).alias("kept")))
