"""Newest-batch-wins merge rules on small hand-built rows, including odd ones."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidepool.operators import merge as M
from tidepool.schemas import CURATED_POSTS, CURATED_USERS, POSTS, SILVER_POSTS, SILVER_USERS, USERS

B1, B2, B3 = "20240101T070000", "20240102T070000", "20240103T070000"
NOW = datetime(2024, 4, 1, 12, 0, 0)
OLD = datetime(2024, 1, 1, 0, 0, 0)


def target_row(i, likes, ver):
    return (str(i), f"t{i}", datetime(2024, 1, 1, 1, 0, 0), "a", str(i), None, likes, 0, 0, ver, OLD)


def staged_row(i, likes, ver, text=None, reply=0):
    return ("a", str(i), "2024-01-02T03:04:05.987Z", str(i) if i is not None else None, None,
            likes, 0, reply, text or f"s{i}", ver)


@pytest.fixture()
def case_tables(spark):
    target = spark.createDataFrame([
        target_row(2, 9, B1), target_row(3, 9, B2), target_row(4, 9, B3), target_row(5, 9, None),
        target_row(6, 9, B1), target_row(8, 9, B1),
    ], CURATED_POSTS)
    staged = spark.createDataFrame([
        staged_row(1, 5, B2), staged_row(2, 5, B2), staged_row(3, 5, B2), staged_row(4, 5, B2),
        staged_row(5, 5, B2), staged_row(7, 5, B2), staged_row(7, 6, B2), staged_row(8, None, B2),
        staged_row(9, 5, B3), staged_row(10, 5, None),
    ], SILVER_POSTS)
    return target, staged


def test_merge_case_table(spark, case_tables):
    target, staged = case_tables
    res = M.merge_batch(spark, target, staged, POSTS, B2, NOW)
    got = {r["id"]: (r["like_count"], r["processed_at"], r["updated_at"] == NOW) for r in res.table.collect()}
    assert got == {
        "1": (5, B2, True),     # insert
        "2": (5, B2, True),     # newer batch wins with a lower count
        "3": (5, B2, True),     # replay replaces
        "4": (9, B3, False),    # stale staged row dropped
        "5": (5, B2, True),     # null target version never blocks
        "6": (9, B1, False),    # untouched
        "7": (6, B2, True),     # duplicate settled by the tie-break
        "8": (None, B2, True),  # a null replaces a value
    }
    created = {r["id"]: r["created_at"] for r in res.table.collect()}
    assert created["1"] == datetime(2024, 1, 2, 3, 4, 5)


def test_stale_rows_and_purge(spark, case_tables):
    target, staged = case_tables
    stale = M.stale_rows(M.staged_batch(staged, POSTS, B2), target, POSTS, B2).collect()
    assert [(r["id"], r["target_processed_at"]) for r in stale] == [("4", B3)]
    left = {r["id"] for r in M.purge_batch(staged, POSTS, B2).collect()}
    assert left == {"9", "10"}


def test_violations_fail_before_write(spark):
    target = spark.createDataFrame([], CURATED_USERS)
    ok15 = "abcdefghijklmno"
    staged = spark.createDataFrame([
        ("2010-01-01T00:00:00.000Z", "1", "n", ok15, B2),
        ("2010-01-01T00:00:00.000Z", "2", "n", ok15 + "   ", B2),
    ], SILVER_USERS)
    res = M.merge_batch(spark, target, staged, USERS, B2, NOW)
    names = {r["id"]: r["username"] for r in res.table.collect()}
    assert names == {"1": ok15, "2": ok15}   # excess trailing spaces are cut
    bad = spark.createDataFrame([("2010-01-01T00:00:00.000Z", "3", "n", ok15 + "p", B2)], SILVER_USERS)
    with pytest.raises(M.MergeViolation):
        M.merge_batch(spark, target, bad, USERS, B2, NOW)
    null_id = spark.createDataFrame([("2010-01-01T00:00:00.000Z", None, "n", "u", B2)], SILVER_USERS)
    with pytest.raises(M.MergeViolation):
        M.merge_batch(spark, target, null_id, USERS, B2, NOW)


def sequential(spark, target, staged, entity):
    """Brute force: merge every valid batch in ascending order, skipping failing ones."""
    batches = sorted({r[0] for r in staged.select(entity.version).collect()
                      if r[0] and len(r[0]) == 15 and r[0][8] == "T"})
    table = target
    for b in batches:
        try:
            table = M.merge_batch(spark, table, staged, entity, b, NOW, check=True).table
            table = spark.createDataFrame(table.collect(), entity.curated)
        except M.MergeViolation:
            continue
    return table


def test_backfill_equals_sequential_merges(spark, case_tables):
    target, staged = case_tables
    long_text = "x" * 10001
    extra = spark.createDataFrame([
        staged_row(11, 1, B1), staged_row(11, 2, B3), staged_row(2, 7, B3),
        staged_row(12, 1, B1, text=long_text),          # makes B1 fail as a whole
        staged_row(13, 1, "", text="empty batch id"), staged_row(14, 1, "2024-01-02"),
    ], SILVER_POSTS)
    all_staged = staged.unionByName(extra)
    res = M.backfill(target, all_staged, POSTS, NOW)
    expect = sequential(spark, target, all_staged, POSTS)
    assert sorted(map(tuple, res.table.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
    skipped = {r["batch_id"] for r in res.skipped.collect()}
    assert skipped == {B1}
    # The null, empty and malformed batch ids are left out and listed.
    assert res.invalid_rows.count() == 3


def test_backfill_order_and_replay_do_not_matter(spark, case_tables):
    target, staged = case_tables
    once = M.backfill(target, staged, POSTS, NOW).table
    twice = M.backfill(target, staged.unionByName(staged).orderBy(F.rand(7)).repartition(3), POSTS, NOW).table
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_upsert_replaces_without_version_check(spark, case_tables):
    target, _ = case_tables
    src = spark.createDataFrame([target_row(4, 1, B1)], CURATED_POSTS).drop("updated_at")
    out = {r["id"]: (r["like_count"], r["processed_at"]) for r in M.upsert(target, src, POSTS, NOW).collect()}
    assert out["4"] == (1, B1) and len(out) == 6


def test_an_unreadable_time_skips_only_its_own_batch(spark, case_tables):
    target, _ = case_tables
    good = ("a", "c", "2024-01-02T03:04:05.987Z", "50", None, 1, 0, 0, "fine", B1, B1)
    junk = ("a", "c", "yesterday", "51", None, 1, 0, 0, "bad time", B2, B2)
    staged = spark.createDataFrame([good, junk], "author_id string, conversation_id string, created_at string, id string, "
                                   "in_reply_to_user_id string, like_count long, quote_count long, reply_count long, "
                                   "text string, processed_at string, exported_date string")
    res = M.backfill(target, staged, POSTS, NOW)
    assert {r["id"] for r in res.table.collect()} >= {"50"} and not res.table.where("id = '51'").count()
    assert [tuple(r) for r in res.skipped.collect()] == [(B2, "unreadable creation time")]
    with pytest.raises(M.MergeViolation) as e:
        M.merge_batch(spark, target, staged, POSTS, B2, NOW)
    assert e.value.count == 1
