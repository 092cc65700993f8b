"""Rows that once went wrong: odd JSON lines, deep fields, long chains, ties and look-alike nulls."""

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from tidepool.functions.timefn import is_batch_id
from tidepool.operators.components import components
from tidepool.operators.sketches import approx_distinct_authors_daily
from tidepool.plans import analytics, staged
from tidepool.plans.batch import export_csv
from tidepool.sources.bronze import readable


def test_a_readable_line_is_exactly_one_object(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cases = {'{"a":1}': True, ' {"a":{"b":2}} ': True, '{"a":1,"a":2}': True, '{"a":1}{"b":2}': False,
             '{"a":1} junk}': False, '{"a":1},{"b":2}': False, "[1]": False, '{"a":': False, "": False}
    rows = spark.createDataFrame([(c,) for c in cases], "body string").select("body", readable("body").alias("ok"))
    assert {r["body"]: r["ok"] for r in rows.collect()} == cases


def test_field_inventory_reaches_any_depth(spark):
    body = "7"
    for i in reversed(range(15)):
        body = f'{{"k{i}":{body}}}' if i % 3 else f'{{"k{i}":[{body}]}}' if body.startswith("{") else f'{{"k{i}":{body}}}'
    lines = spark.createDataFrame([("b", "f", 1, body)], "exported_date string, file_name string, line_no long, body string")
    assert [(r["path"], r["occurrences"], r["json_types"]) for r in staged.bronze_field_inventory(lines).collect()] == [
        (".".join(f"k{i}" for i in range(15)), 1, ["number"])]


def test_components_of_a_long_shuffled_chain(spark):
    ids = random.Random(5).sample(range(10_000), 1000)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (20_000, 20_001), (5, None), (30_000, 30_000)], "a long, b long")
    found = {r["vertex"]: r["component"] for r in components(edges).collect()}
    assert found == {i: min(ids) for i in ids} | {20_000: 20_000, 20_001: 20_000}


def test_batch_ids_must_be_real_times(spark):
    ids = ["20240102T070000", "20241399T070000", "20240102T070000\n", None]
    got = spark.createDataFrame([(i,) for i in ids], "b string").select(is_batch_id("b")).collect()
    assert [r[0] for r in got] == [True, False, False, False]


def test_a_day_of_unknown_authors_is_reported(spark):
    posts = spark.createDataFrame([("a", datetime(2024, 1, 1)), (None, datetime(2024, 1, 2))], "author_id string, created_at timestamp_ntz")
    assert sorted(map(tuple, analytics.daily_new_authors(posts).collect())) == [
        (date(2024, 1, 1), 1, 1, 1.0), (date(2024, 1, 2), 0, 0, None)]


def test_distinct_estimate_ignores_row_order(spark):
    authors = [(f"u{i}", datetime(2024, 1, 1)) for i in range(20_000)]
    got = [approx_distinct_authors_daily(spark.createDataFrame(rows, "author_id string, created_at timestamp_ntz")).first()[2]
           for rows in (authors, authors[::-1])]
    assert got[0] == got[1] and abs(got[0] - 20_000) < 600


def test_csv_keeps_texts_that_look_like_null(spark, work_dir):
    rows = [("\\N", 1), ("\\\\N", 2), (None, 3), ("", 4), ("a\nN", 5)]
    table = spark.createDataFrame(rows, "t string, n long")
    assert sorted(map(tuple, export_csv(spark, table, f"{work_dir}/csv").collect()), key=lambda r: r[1]) == rows


def test_first_reply_goes_to_the_latest_post_before_it(spark):
    rows = [("1", "ann", None, "c", "2024-01-01 10:00:00"), ("2", "ann", None, "c", "2024-01-01 11:00:00"),
            ("3", "ann", None, "c", "2024-01-01 11:00:00"), ("4", "bob", "ann", "c", "2024-01-01 10:00:30"),
            ("5", "bob", "ann", "c", "2024-01-01 11:00:00"), ("6", "cat", "ann", "c", "2024-01-01 12:00:00"),
            ("7", "ann", "ann", "c", "2024-01-01 13:00:00"), ("8", "cat", "ann", None, "2024-01-01 10:00:01"),
            ("9", "cat", "bob", "c", "2024-01-01 09:00:00"), ("10", None, "ann", "c", None)]
    posts = spark.createDataFrame(rows, "id string, author_id string, in_reply_to_user_id string, conversation_id string, at string")
    posts = posts.withColumn("created_at", F.to_timestamp_ntz("at"))
    found = {r[0]: tuple(r)[1:] for r in analytics.author_reply_latency(posts).collect()}
    # Posts 1 and 3 are answered, after 30 and 0 seconds.
    assert found == {"ann": (4, 2, 15.0, 15.0), "bob": (2, 0, None, None), "cat": (3, 0, None, None)}
