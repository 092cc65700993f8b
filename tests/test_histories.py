"""Run history, erasure, the dimensional warehouse and UTC times, on small pages made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidepool.plans import batch, erasure, history, staged, star
from tidepool.schemas import CURATED_POSTS, CURATED_USERS, FEED_LINES, SILVER_POSTS

NOW = datetime(2024, 4, 1, 12, 0, 0)
DAYS = [f"202401{d:02d}T070000" for d in range(1, 7)]
T0 = "2024-01-01T10:00:00.000Z"


def post(post_id, author="1", likes=0, text="text", created_at=T0, **more):
    return {"id": post_id, "author_id": author, "text": text, "created_at": created_at,
            "public_metrics": {"like_count": likes, "quote_count": 0, "reply_count": 0}, **more}


def user(user_id, name="Name", username="name"):
    return {"id": user_id, "name": name, "username": username, "created_at": T0}


def page(posts=None, users=None, **more):
    return json.dumps({"data": posts or [], "includes": {"users": users or [], "media": [{"id": "1"}]}, **more}, ensure_ascii=False)


#: (batch, body) of landed lines: replaced and new ids, names that are too long, null ids, bad times, a cut line.
LANDED = [
    (DAYS[0], page([post("a", likes=1), post("a", likes=3), post("b")], [user("1"), user("2")])),
    (DAYS[0], page([post("old")], [user("1", "Other")])),
    (DAYS[1], page([post("a"), post("c"), post("c", created_at="never")], [user("1", "x" * 51), user("3")])),
    (DAYS[1], '{"data":['),
    (DAYS[2], page([post("c"), post("d", created_at="never"), post("newer")], [user("3"), user("1", "x" * 50 + "  ")])),
    (DAYS[3], page([post(None), post(None, text="y" * 10001), post("d")], [])),
    (DAYS[4], page([post("d"), post("c"), post("e"), post("newer", created_at="never")], [user("2"), user("4", "x" * 51), user("4", "a")])),
    (DAYS[5], '{"meta":{"result_count":0}}'),
    ("", page([post("z")])),
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame([(b, "search.json", i, body) for i, (b, body) in enumerate(LANDED)], FEED_LINES)


@pytest.fixture(scope="module")
def curated(spark):
    posts = [(i, "t", NOW, "1", i, None, 0, 0, 0, version, NOW) for i, version in (("old", None), ("newer", "20240301T070000"))]
    return spark.createDataFrame(posts, CURATED_POSTS), spark.createDataFrame([("2", "n", "u", NOW, DAYS[0], NOW)], CURATED_USERS)


def test_history_equals_running_batch_by_batch(spark, landed, curated, work_dir):
    got = history.run_history(spark, landed, *curated)
    report = {(r["batch_id"], r["entity"]): r.asDict() for r in got.report.collect()}
    assert len(report) == 12
    tables = dict(zip(("posts", "users"), curated))
    for day in DAYS:
        run = batch.run_batch(spark, landed, tables["posts"], tables["users"], day, NOW.replace(day=int(day[6:8])), work_dir)
        for name, after in (("posts", run.posts_table), ("users", run.users_table)):
            r, before = report[day, name], {x["id"] for x in tables[name].collect()}
            written = {x["id"] for x in after.collect() if x["processed_at"] == day} if r["status"] == "merged" else set()
            assert (r["inserted"], r["replaced"]) == (len(written - before), len(written & before)), (day, name)
            assert (r["status"] == "failed") == (name in run.errors) == (r["violations"] > 0), (day, name)
            assert r["corrupt_lines"] == run.corrupt_lines and r["lines"] == sum(b == day for b, _ in LANDED)
            tables[name] = after
    assert [report[d, "posts"]["staged"] for d in DAYS] == [4, 3, 3, 3, 4, 0]
    assert [report[d, "posts"]["stale"] for d in DAYS] == [0, 0, 1, 0, 1, 0]
    assert [report[d, "posts"]["violations"] for d in DAYS] == [0, 0, 1, 1, 0, 0]
    assert [report[d, "users"]["violations"] for d in DAYS] == [0, 1, 0, 0, 0, 0]
    problems = {(r["batch_id"], r["entity"], r["problem"], r["id"], r["length"]) for r in got.violations.collect()}
    assert problems == {(DAYS[1], "users", "too_long", "1", 51), (DAYS[2], "posts", "bad_time", "d", 5),
                        (DAYS[3], "posts", "null_id", None, None)}


def test_history_of_nothing(spark, landed, curated):
    got = history.run_history(spark, landed.limit(0), *curated)
    assert got.report.count() == got.violations.count() == 0


def erased(spark, lines, users):
    users = spark.createDataFrame([(u,) for u in users], "id string")
    return {r["line_no"]: r for r in erasure.erase_from_pages(lines, users).collect()}


def test_erased_pages_keep_everything_else(spark):
    odd = post("a", "7", geo={"x": [1.50, None, 12345678901234567890]}, entities=None)
    bodies = [page([post("a", "7"), odd | {"author_id": "8"}], [user("7"), user("8")], meta={"n": 1.10, "e": "é\n"}),
              '  {"data" : [ {"id":"7", "author_id":"17"} ], "includes":{}, "x":1.0 } ',
              page([post("c", "7"), post("d", "9", in_reply_to_user_id="7")], [user("9")]),
              page([post("e", "7")]), '{"data":{"author_id":"7"}}', "{}", '{"data":[{"author_id":7,"id":"f"},3]}',
              '{"data":[{"author_id":"178"', '{"data":[{"author_id":"18"']
    lines = spark.createDataFrame([("b", "f", i, b) for i, b in enumerate(bodies)] * 2, FEED_LINES)
    assert erasure.erase_from_pages(lines, spark.createDataFrame([("7",)], "id string")).count() == 2 * (len(bodies) - 1)
    got = erased(spark, lines, ["7", None, "none"])
    assert {i: (r["posts_removed"], r["users_removed"]) for i, r in got.items()} == {
        0: (1, 1), 1: (0, 0), 2: (1, 0), 3: (1, 0), 4: (0, 0), 5: (0, 0), 6: (1, 0), 8: (0, 0)}
    for i, r in got.items():
        if r["posts_removed"] + r["users_removed"] == 0:
            assert r["body"] == bodies[i]
            continue
        want = json.loads(bodies[i])
        want["data"] = [p for p in want["data"] if not isinstance(p, dict) or str(p["author_id"]) != "7"]
        if r["users_removed"]:
            want["includes"]["users"] = [u for u in want["includes"]["users"] if u["id"] != "7"]
        assert json.loads(r["body"]) == want
    again = spark.createDataFrame([("b", "f", i, r["body"]) for i, r in got.items()], FEED_LINES)
    assert all(r["posts_removed"] + r["users_removed"] == 0 for r in erased(spark, again, ["7"]).values())
    assert {i: r["body"] for i, r in erased(spark, lines, []).items()} == dict(enumerate(bodies))


def test_erasure_reaches_every_table(spark, landed, curated, work_dir):
    users = spark.createDataFrame([("1",), ("1",)], "id string")
    tables = {"curated_posts": (curated[0], "author_id"), "curated_users": (curated[1], "id")}
    pages = erasure.erase_users(spark, users, landed, tables, work_dir)
    assert pages.agg(F.sum("posts_removed")).first()[0] == 18 and pages.count() == len(LANDED)
    assert sorted(x.count() for x in (spark.read.parquet(f"{work_dir}/{name}/*") for name in tables)) == [0, 1]


def test_facts_keep_the_profile_of_their_time(spark, work_dir):
    def sighting(post_id, day, author, text="#Tag #tag #other"):
        return author, post_id, "2024-01-03T23:59:59Z", post_id, None, 1, 2, 3, text, day

    rows = [sighting("a", DAYS[0], "1"), sighting("a", DAYS[2], "1"), sighting("a", DAYS[2], "1"), sighting("b", DAYS[4], "1", None),
            sighting("c", DAYS[1], "2"), sighting("d", DAYS[1], None), sighting(None, DAYS[1], "1"), sighting("e", "", "1")]
    versions = spark.createDataFrame([("1", "x", "x", DAYS[1], DAYS[4]), ("1", "y", "y", DAYS[4], None), ("2", "z", "z", DAYS[2], None)],
                                     "id string, name string, username string, valid_from string, valid_to string")
    facts = star.build_star(spark, spark.createDataFrame(rows, SILVER_POSTS), versions, f"{work_dir}/star")
    got = {(r["id"], r["batch_id"]): (r["author_valid_from"], r["hashtags"]) for r in facts.collect()}
    assert got == {("a", DAYS[0]): (None, 2), ("a", DAYS[2]): (DAYS[1], 2), ("b", DAYS[4]): (DAYS[4], 0),
                   ("c", DAYS[1]): (None, 2), ("d", DAYS[1]): (None, 2)}
    assert spark.read.parquet(f"{work_dir}/star/post_hashtags").count() == 8
    spark.createDataFrame([("tag",)], "hashtag string").write.mode("overwrite").parquet(f"{work_dir}/star/hashtags")
    with pytest.raises(star.MissingDimensionKey):
        star.check_keys(spark, f"{work_dir}/star")


TIMES = {  # text: true UTC, stored time, seconds between them
    "2024-01-02T03:04:05.987-03:00": ("2024-01-02 06:04:05", "2024-01-02 03:04:05", -10800),
    "2024-03-31 02:30:00": ("2024-03-31 02:30:00", "2024-03-31 02:30:00", 0),
    "2024-03-31T02:30:00+18:00": ("2024-03-30 08:30:00", "2024-03-31 02:30:00", 64800),
    "2024-03-31T02:30:00+18:01": (None, "2024-03-31 02:30:00", None),
    "2024-03-31T02:30:00.Z": (None, "2024-03-31 02:30:00", None),
    "2024-02-30T02:30:00Z": (None, None, None),
    "2024-01-02  3:04:05": (None, None, None),
    "2024-01-02T03:04:05+0300": (None, "2024-01-02 03:04:05", None),
    "soon": (None, None, None),
}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/Sao_Paulo"])
def test_utc_times_in_any_session_zone(spark, landed, zone):
    texts = spark.createDataFrame([(t,) for t in [*TIMES, None, "soon"]], "created_at string")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r[0]: tuple(r)[1:] for r in staged.created_at_utc(landed.limit(0), texts).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {t: (u and str(u), m and str(m), s) for t, (u, m, s) in got.items()} == TIMES
