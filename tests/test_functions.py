"""Column functions, the field inventory and table initialisation."""

import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidepool.functions.text import hashtags, matches_term, mentions, normalise_text, words
from tidepool.functions.timefn import batch_id_of, covering_run_times, iso_with_00z, parse_created_at
from tidepool.plans import batch, staged
from tidepool.schemas import CURATED_POSTS, CURATED_USERS
from tidepool.sources.tables import latest_version, read_table


def one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_created_at(spark):
    got = one(spark, ["2024-01-02T03:04:05.987Z", "2024-01-02 03:04:05", "2024-01-02T03:04:05-03:00", None],
              parse_created_at)
    assert got == [datetime(2024, 1, 2, 3, 4, 5)] * 3 + [None]
    with pytest.raises(Exception):
        one(spark, ["junk"], parse_created_at)


def test_covering_runs_at_boundaries(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 2, 3, 59, 59),), (datetime(2024, 1, 2, 4, 0, 0),)],
                               "ts timestamp_ntz")
    got = [[r for r in row[0]] for row in
           df.select(F.transform(covering_run_times("ts"), lambda t: batch_id_of(t))).collect()]
    assert got == [["20240101T070000", "20240102T070000"], ["20240102T070000", "20240103T070000"]]
    run = spark.createDataFrame([(datetime(2024, 1, 2, 7),)], "e timestamp_ntz")
    r = run.select(iso_with_00z(F.col("e") - F.expr("INTERVAL 27 HOURS")),
                   iso_with_00z(F.col("e") + F.expr("INTERVAL 21 HOURS"))).first()
    assert tuple(r) == ("2024-01-01T04:00:00.00Z", "2024-01-03T04:00:00.00Z")


def test_term_matching(spark):
    texts = ["Covid!", "#COVID", "(covid)", "COVID-19", "#covid19", "anticovid", "covidiota", None,
             "covid\u00e9", "covid\u0301 x", "\u00e9 covid"]
    assert one(spark, texts, lambda c: matches_term(c, "covid")) == [
        True, True, True, True, False, False, False, False, False, True, True]
    assert one(spark, ["a #covid b", "a covid b"], lambda c: matches_term(c, "#covid")) == [True, False]


def test_hashtags_mentions_words(spark):
    # Decomposed and composed accents count as the same hashtag; '#' right after a letter is not one.
    got = one(spark, ["#Vacina #VACINA x#no #vacina\u00e7\u00e3o #vacinac\u0327a\u0303o"], hashtags)[0]
    assert sorted(got) == ["vacina", "vacinação"]
    assert one(spark, ["@Ab_c hi @abc @" + "x" * 16 + " e@mail"], mentions)[0] == ["ab_c", "abc"]
    assert sorted(one(spark, ["Olá olá #tag @user https://x.y/abc de vacinação"], words)[0]) == \
        ["olá", "vacinação"]
    assert one(spark, ["  A  b\n\tC  "], normalise_text) == ["a b c"]


def _leaves(value, path, out):
    if isinstance(value, dict):
        for k, v in value.items():
            _leaves(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list) and any(isinstance(x, dict) for x in value):
        for x in value:
            _leaves(x, path, out)
    else:
        kind = ("null" if value is None else "boolean" if isinstance(value, bool) else
                "number" if isinstance(value, (int, float)) else "string" if isinstance(value, str)
                else "array")
        out.append((path, kind))


def test_field_inventory_against_python(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/odd", "feed_pages")
    expect = defaultdict(lambda: [0, set()])
    for r in lines.collect():
        try:
            page = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(page, dict):
            continue
        found = []
        _leaves(page, "", found)
        for path, kind in found:
            e = expect[(r["exported_date"], path)]
            e[0] += 1
            e[1].add(kind)
    got = {(r["exported_date"], r["path"]): [r["occurrences"], set(r["json_types"])]
           for r in staged.bronze_field_inventory(lines).collect()}
    assert got == dict(expect)


def test_init_tables_creates_once(spark, work_dir):
    made = batch.init_tables(spark, work_dir)
    posts = spark.read.parquet(made["curated/posts"])
    assert posts.count() == 0 and [f.name for f in posts.schema] == CURATED_POSTS.fieldNames()
    users = spark.read.parquet(made["curated/users"])
    assert [(f.name, f.dataType.simpleString()) for f in users.schema] == \
        [(f.name, f.dataType.simpleString()) for f in CURATED_USERS]
    staging = spark.read.parquet(made["staging/posts"])
    assert dict((f.name, f.dataType.simpleString()) for f in staging.schema)["created_at"] == "string"
    again = batch.init_tables(spark, work_dir)
    assert again == made
    assert latest_version(spark, f"{work_dir}/curated/posts")[2] == made["curated/posts"]


def test_flatten_building_blocks(spark):
    from tidepool.operators.flatten import (expand_struct, explode_array, flatten_entities,
                                            project_nested, stamp_batch)
    df = spark.createDataFrame(
        [(1, [("a", (1,)), ("b", (2,))]), (2, []), (3, None)],
        "k int, arr array<struct<s:string, m:struct<n:int>>>")
    exploded = explode_array(df, "arr")
    assert exploded.count() == 2
    assert expand_struct(exploded, "e").columns == ["s", "m"]
    flat = project_nested(expand_struct(exploded, "e"), [("s", "s"), ("n", "m.n")])
    assert sorted(map(tuple, flat.collect())) == [("a", 1), ("b", 2)]
    fe = flatten_entities(df, "arr", [("s", "s"), ("n", "m.n")], keep=["k"])
    assert sorted(map(tuple, fe.collect())) == [(1, "a", 1), (1, "b", 2)]
    assert stamp_batch(fe, "20240102T070000").select("processed_at").distinct().first()[0] == "20240102T070000"


def test_check_keys_reports_injected_faults(spark):
    from tidepool.operators.quality import check_keys
    t = datetime(2024, 1, 1)
    # Made-up faulty rows: two null ids, a repeated id, missing update times.
    posts = spark.createDataFrame([(None, t), (None, None), ("1", t), ("1", None), ("2", t)],
                                  "id string, updated_at timestamp_ntz")
    users = spark.createDataFrame([("9", t)], "id string, updated_at timestamp_ntz")
    got = {(r["tbl"], r["problem"], r["id"]): r["n_rows"]
           for r in check_keys({"posts": posts, "users": users}).collect()}
    assert got == {("posts", "null_id", None): 2, ("posts", "duplicate_id", "1"): 2,
                   ("posts", "null_updated_at", None): 1, ("posts", "null_updated_at", "1"): 1}


def test_quarantine_strict_mode(spark, data_dir, work_dir):
    from tidepool.plans import jobs
    from tidepool.sources.bronze import CorruptLineError
    tables = f"{data_dir}/odd"
    got = jobs.quarantine_corrupt_lines(spark, tables, work_dir=f"{work_dir}/q")
    assert got.count() >= 1
    with pytest.raises(CorruptLineError):
        jobs.quarantine_corrupt_lines(spark, tables, work_dir=f"{work_dir}/q2", strict=True)
