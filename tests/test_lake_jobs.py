"""Landed pages, batch runs, resumable backfill and round trips."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_multiset
from tidepool.operators.flatten import extract_posts, extract_users
from tidepool.plans import batch, jobs, staged
from tidepool.plans.pages import build_pages, read_page_files, write_page_files
from tidepool.schemas import FEED_LINES, POSTS
from tidepool.sources.bronze import CorruptLineError, readable_pages
from tidepool.sources.tables import read_table

B2 = "20240102T070000"
NOW = datetime(2024, 4, 1, 12, 0, 0)

# Hand-written search pages (made up for the test): a post seen twice with
# other counters, a reply, non-ASCII text and an empty last page.
PAGE1 = ('{"data":[{"id":"1460000000000000001","text":"vacinação #COVID 😷","created_at":"2024-01-02T03:04:05.987Z",'
         '"author_id":"1","conversation_id":"1460000000000000001","public_metrics":{"like_count":3,"quote_count":0,'
         '"reply_count":1,"retweet_count":9}},{"id":"1460000000000000002","text":"covid, \\"quoted\\"\\nsecond line",'
         '"created_at":"2024-01-02T04:00:00.000Z","author_id":"2","conversation_id":"1460000000000000001",'
         '"in_reply_to_user_id":"1","public_metrics":{"like_count":0,"quote_count":0,"reply_count":0,'
         '"retweet_count":0}}],"includes":{"users":[{"id":"1","name":"User One","username":"one",'
         '"created_at":"2010-01-01T00:00:00.000Z"},{"id":"2","name":"User Two","username":"two",'
         '"created_at":"2011-01-01T00:00:00.000Z"}]},"meta":{"next_token":"p2","result_count":2}}')
PAGE2 = ('{"data":[{"id":"1460000000000000001","text":"vacinação #COVID 😷","created_at":"2024-01-02T03:04:05.987Z",'
         '"author_id":"1","conversation_id":"1460000000000000001","public_metrics":{"like_count":4,"quote_count":0,'
         '"reply_count":1,"retweet_count":9}}],"includes":{"users":[{"id":"1","name":"User One","username":"one",'
         '"created_at":"2010-01-01T00:00:00.000Z"}]},"meta":{"next_token":"p3","result_count":1}}')
PAGE3 = '{"meta":{"result_count":0}}'
CUT = '{"data":['


def lines(spark, bodies, batch_id=B2):
    rows = [(batch_id, "search_20240102.json", i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_LINES)


def test_transform_and_merge_hand_pages(spark, work_dir):
    ln = lines(spark, [PAGE1, PAGE2, PAGE3])
    t = batch.transform_batch(spark, ln, B2, silver_root=f"{work_dir}/silver", staging_root=f"{work_dir}/staging")
    assert t.posts.count() == 3 and t.users.count() == 3 and t.corrupt_lines == 0
    from tidepool.sources.tables import latest_version
    assert spark.read.parquet(latest_version(spark, f"{work_dir}/staging/posts")[2]).count() == 3
    empty_posts = spark.createDataFrame([], POSTS.curated)
    empty_users = spark.createDataFrame([], "id string, name string, username string, created_at timestamp_ntz, "
                                            "processed_at string, updated_at timestamp_ntz")
    run = batch.run_batch(spark, ln, empty_posts, empty_users, B2, NOW, work_dir)
    posts = {r["id"]: r for r in run.posts_table.collect()}
    assert len(posts) == 2 and run.users_table.count() == 2 and not run.errors
    first = posts["1460000000000000001"]
    assert first["like_count"] == 4 and first["created_at"] == datetime(2024, 1, 2, 3, 4, 5)
    assert posts["1460000000000000002"]["text"] == 'covid, "quoted"\nsecond line'


def test_page_variants(spark):
    only2 = extract_posts(lines(spark, [PAGE2])).collect()
    assert len(only2) == 1 and only2[0]["in_reply_to_user_id"] is None
    empty = extract_posts(lines(spark, [PAGE3]))
    assert empty.count() == 0 and empty.columns == POSTS.silver_columns
    audit = {r["exported_date"]: r for r in staged.page_audit(lines(spark, [PAGE1, PAGE2])).collect()}
    assert audit[B2]["complete"] is False and audit[B2]["last_pages"] == 0
    withcut = lines(spark, [PAGE1, PAGE2, PAGE3, CUT])
    a = staged.page_audit(withcut).collect()[0]
    assert (a["pages"], a["posts"], a["corrupt_lines"], a["last_pages"], a["complete"]) == (3, 3, 1, 1, False)
    assert extract_posts(withcut).count() == 3 and extract_users(withcut).count() == 3
    with pytest.raises(CorruptLineError):
        readable_pages(withcut, strict=True)


def test_transform_rejects_bad_batch_id(spark, work_dir):
    with pytest.raises(batch.InvalidBatchId):
        batch.transform_batch(spark, lines(spark, [PAGE1]), "2024-01-02", silver_root=f"{work_dir}/s")


def test_run_batch_merges_are_independent(spark, work_dir):
    # A username of 16 characters breaks only the users merge.
    bad_user = PAGE2.replace('"username":"one"', '"username":"sixteen_chars_xx"')
    ln = lines(spark, [bad_user])
    posts0 = spark.createDataFrame([], POSTS.curated)
    users0 = spark.createDataFrame([], "id string, name string, username string, created_at timestamp_ntz, "
                                       "processed_at string, updated_at timestamp_ntz")
    run = batch.run_batch(spark, ln, posts0, users0, B2, NOW, work_dir)
    assert run.posts_table.count() == 1 and run.users_table.count() == 0 and "users" in run.errors


def test_resume_after_crash_equals_backfill(spark, data_dir, work_dir):
    tables = f"{data_dir}/sf0.01"
    full = jobs.backfill_posts(spark, tables, now=NOW, work_dir=f"{work_dir}/full")
    root = f"{work_dir}/resume/curated/posts"
    st = jobs.staged_posts(spark, tables)
    initial = read_table(spark, tables, "curated_posts")
    batch.resumable_backfill(spark, initial, st, POSTS, NOW, root, batches_per_commit=40, max_commits=1)
    # A crash in the middle of the next version leaves a folder without _SUCCESS.
    spark.range(3).write.parquet(f"{root}/v000000002_20991231T070000_0123456789ab")
    import os
    os.remove(f"{root.removeprefix('file:')}/v000000002_20991231T070000_0123456789ab/_SUCCESS")
    path = batch.resumable_backfill(spark, initial, st, POSTS, NOW, root, batches_per_commit=40)
    resumed = spark.read.schema(POSTS.curated).parquet(path)
    ok, msg = same_multiset(rows_of(resumed), rows_of(full))
    assert ok, msg


def test_resumed_backfill_computes_staged_rows_once(spark, data_dir, work_dir, monkeypatch):
    seen, staged = spark.sparkContext.accumulator(0), jobs.staged_posts(spark, f"{data_dir}/sf0.001")

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    monkeypatch.setattr(jobs, "staged_posts", lambda *_: staged.mapInPandas(count, staged.schema))
    got = jobs.resume_backfill(spark, f"{data_dir}/sf0.001", now=NOW, work_dir=work_dir)
    assert seen.value == staged.count()
    assert got.count() == jobs.backfill_posts(spark, f"{data_dir}/sf0.001", now=NOW).count()


def test_export_csv_round_trip(spark, data_dir, work_dir):
    t = read_table(spark, f"{data_dir}/odd", "curated_posts")
    # Odd values made up for the test: blanks, quotes, separators, newlines, emoji, empty text.
    extra = spark.createDataFrame([
        ("x1", '  "a",b\tc\r\nd 😷  ', datetime(2024, 1, 2, 3, 4, 5, 123456), None, None, None, None, None, None,
         None, datetime(2024, 1, 1)),
        ("x2", "", None, "", None, None, 0, 0, 0, "", datetime(2024, 1, 1)),
        ("x3", None, None, None, None, None, None, None, None, None, datetime(2024, 1, 1)),
    ], POSTS.curated)
    both = t.unionByName(extra)
    back = batch.export_csv(spark, both, f"{work_dir}/csv")
    ok, msg = same_multiset(rows_of(back), rows_of(both))
    assert ok, msg


def test_page_files_flatten_back_to_silver(spark, data_dir, work_dir):
    tables = f"{data_dir}/odd"
    sp = read_table(spark, tables, "silver_posts")
    su = read_table(spark, tables, "silver_users")
    batches = write_page_files(spark, build_pages(sp, su), f"{work_dir}/bronze")
    back = read_page_files(spark, f"{work_dir}/bronze", batches)
    nums = back.groupBy("exported_date").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("m"),
                                             F.countDistinct("line_no").alias("d")).collect()
    assert all(r["n"] == r["m"] + 1 == r["d"] for r in nums)
    flat = extract_posts(back)
    expect = sp.where(F.col("exported_date").isNotNull()).withColumn("processed_at", F.col("exported_date")) \
        .select(*POSTS.silver_columns)
    ok, msg = same_multiset(rows_of(flat), rows_of(expect))
    assert ok, msg
    for r in back.limit(20).collect():
        page = json.loads(r["body"])
        assert "\n" not in r["body"] and len(page["data"]) <= 10


def test_json_roundtrip_law(spark, data_dir):
    from tidepool.schemas import PAGE
    from tidepool.sources.bronze import with_page
    lines_df = read_table(spark, f"{data_dir}/odd", "feed_pages")
    out = staged.json_roundtrip(lines_df).withColumnRenamed("page", "page_json")
    decoded = with_page(lines_df).select("exported_date", "line_no", "ok", "page")
    j = out.join(decoded, ["exported_date", "line_no"])
    assert j.count() == lines_df.count()
    again = F.to_json(F.from_json("page_json", PAGE), {"ignoreNullFields": "false"})
    first = F.to_json("page", {"ignoreNullFields": "false"})
    bad = j.where((F.col("page_json").isNull() != ~F.col("ok"))
                  | (F.col("ok") & ~again.eqNullSafe(first))
                  | F.col("page_json").contains("\n"))
    assert bad.count() == 0


def test_landing_files_round_trip(spark, data_dir, work_dir):
    from tidepool.plans.landing import land_pages, read_landed_lines
    from tidepool.sources.bronze import read_landed_json, with_page
    lines = read_table(spark, f"{data_dir}/odd", "feed_pages")
    batches = land_pages(spark, lines, f"{work_dir}/bronze")
    back = read_landed_lines(spark, f"{work_dir}/bronze", batches)
    ok, msg = same_multiset(rows_of(back.select("exported_date", "body")),
                            rows_of(lines.select("exported_date", "body")))
    assert ok, msg
    names = {r["file_name"] for r in back.select("file_name").distinct().collect()}
    assert all(n.startswith("search_") and n.endswith(".json") for n in names)
    scanned = read_landed_json(spark, f"{work_dir}/bronze")
    expect = with_page(lines).where("ok")
    assert scanned.count() == expect.count() < lines.count()
    ok, msg = same_multiset(rows_of(scanned.select("exported_date", F.to_json("data"))),
                            rows_of(expect.select("exported_date", F.to_json("page.data"))))
    assert ok, msg
    with pytest.raises(Exception, match="corrupt landed line"):
        read_landed_json(spark, f"{work_dir}/bronze", strict=True).select("data").collect()
