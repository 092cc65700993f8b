"""Judge URLs by a written host list and, where it is silent, by rules mined from it.

URLs that the list covers are labelled examples.  Frequent-pattern growth finds
the token combinations that come with blocked ones; combinations with enough
support and confidence become rules.  An inverted index (token -> rules) finds
the rules whose tokens a URL has all of.

Odd input: a null URL, or one without ``://``, has an empty host and path, fits
no rule and is allowed.  Repeated pages are judged alike; an empty table gives
an empty result; columns other than page_id and url are ignored.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import write_and_read

#: (verdict, host, path): a rule fits its host and all subdomains, and every path that starts with its own.
HOST_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

MIN_SUPPORT = 0.005     # share of labelled token sets that hold the combination
MIN_CONFIDENCE = 0.9    # share of those that are blocked
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest listed rule that fits; null if none does."""
    best = F.lit(None)
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        best = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments, marked by kind; numbers count as one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:")))


def mine_block_rules(examples: DataFrame) -> DataFrame:
    """``rule_id``, ``n``, ``item``, ``token``: token combinations that go with blocked URLs.

    A rule matches a URL that has a token of each of its ``n`` items.

    ``examples`` has ``tokens`` and ``verdict``.  Support and confidence prune
    the rules.  Tokens that only ever come together, such as the segments of a
    deep path, are mined as one item: apart, n of them would make 2^n combinations,
    all with the same support and confidence, of which a URL needs to match one.
    """
    blocked = "verdict:block"
    # A token set's copies lie in the same sets of others, so each is looked at once.
    sets = examples.select(F.xxhash64("tokens").alias("h"), "tokens").distinct()
    seen = (sets.select("h", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("x"), F.bit_xor(F.xxhash64("h")).alias("y")))
    together, _ = write_and_read(seen.groupBy("n", "x", "y").agg(F.sort_array(F.collect_list("token")).alias("all"))
                                 .select(F.col("all")[0].alias("token"), "all"), "url-tokens")
    # Of each such group, the first token stands for all.
    first = (sets.select("h", F.explode("tokens").alias("token")).join(together.select("token"), "token", "left_semi")
             .groupBy("h").agg(F.collect_list("token").alias("few")))
    examples = examples.select(F.xxhash64("tokens").alias("h"), "verdict").join(first, "h")
    items = examples.select(F.when(F.col("verdict") == "block", F.array_append("few", F.lit(blocked)))
                            .otherwise(F.col("few")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(blocked)))
    rules = rules.select(F.xxhash64(F.sort_array("antecedent")).alias("rule_id"), F.size("antecedent").alias("n"),
                         F.explode("antecedent").alias("item"))
    return rules.join(together, F.col("item") == F.col("token")).select("rule_id", "n", "item", F.explode("all").alias("token"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """page_id, host, path, rule (the listed rule that decided, else null), verdict and n_mined_rules.

    ``verdict`` is the longest fitting listed rule's; for URLs without one it is
    ``block`` if a mined rule matches, else ``allow``.
    """
    host, path = split_url(F.col("url"))
    d = pages.select("page_id", host.alias("host"), path.alias("path"))
    d = d.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    d = d.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    index, _ = write_and_read(mine_block_rules(
        d.where(F.col("listed").isNotNull()).select("tokens", F.col("listed.verdict").alias("verdict"))), "url-rules")
    # URLs with the same tokens are matched once.
    sets = d.where(F.col("listed").isNull()).select(F.xxhash64("tokens").alias("set_id"), "tokens").distinct()
    matched = (sets.select("set_id", F.explode("tokens").alias("token")).join(index, "token")
               .select("set_id", "rule_id", "n", "item").distinct().groupBy("set_id", "rule_id", "n").count().where(F.col("count") == F.col("n"))
               .groupBy("set_id").agg(F.count(F.lit(1)).alias("n_mined_rules")))
    # Listed pages have a key too: null ones would all meet in one task.
    d = d.withColumn("set_id", F.xxhash64("tokens")).join(matched, "set_id", "left")
    d = d.withColumn("n_mined_rules", F.when(F.col("listed").isNull(), F.col("n_mined_rules")))
    return d.select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", F.when(F.col("n_mined_rules") > 0, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("n_mined_rules", F.lit(0)).alias("n_mined_rules"))
