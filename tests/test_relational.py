"""General operators and readers on small made-up tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import relational as rel
from tessera.sources.csv import RecordKind, read_feature_csv, split_records


def test_upsert_overwrites_only_supplied_columns(spark):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, name string, score int")
    upd = spark.createDataFrame([(2, 25), (3, 30)], "k int, score int")
    got = sorted(tuple(r) for r in rel.upsert(base, upd, ["k"]).collect())
    assert got == [(1, "a", 10), (2, "b", 25), (3, None, 30)]


def test_latest_per_key_and_duplicates(spark):
    df = spark.createDataFrame([("u", 1, "old"), ("u", 2, "new"), ("v", 1, "x"), ("v", 1, "x")],
                               "url string, ts int, body string")
    assert sorted(tuple(r) for r in rel.latest_per_key(df, ["url"], "ts").collect()) == [("u", 2, "new"), ("v", 1, "x")]
    assert [tuple(r) for r in rel.duplicate_keys(df, ["url", "ts"]).collect()] == [("v", 1, 2)]


def test_tags_and_nested_lookup(spark):
    # Made-up posts with mixed-case and repeated tags.
    posts = spark.createDataFrame([(1, 1, "<Java><c++>"), (2, 1, "<python><python>"), (3, 1, None), (4, 2, None)],
                                  "Id long, PostTypeId int, Tags string")
    assert sorted(r["Id"] for r in rel.with_any_tag(posts, ["java", "go"]).collect()) == [1]
    assert rel.count_tags_matching(posts, "java|c\\+\\+") == 2
    answers = spark.createDataFrame([(10, 1), (11, 1)], "aid long, parent long")
    nested = {r["Id"]: len(r["answers"]) for r in rel.lookup_nested(posts, answers, "Id", "parent", "answers").collect()}
    assert nested == {1: 2, 2: 0, 3: 0, 4: 0}
    assert rel.unwind(rel.lookup_nested(posts, answers, "Id", "parent", "answers"), "answers", True).count() == 5


def test_range_filter_pagination_and_orphans(spark):
    df = spark.range(20).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    assert rel.range_filter(df, {"v": (2, 3), "k": (None, 10)}).count() == 4  # k = 2, 3, 9, 10
    page, total, pages = rel.paginate(df, [F.desc("k")], page=2, size=6)
    assert [r["k"] for r in page.collect()] == [13, 12, 11, 10, 9, 8] and total == 20 and pages == 4
    parent = spark.range(5).select(F.col("id").alias("pk"))
    assert rel.orphans(df, "k", parent, "pk").count() == 15


def _file(text):
    path = os.path.join(tempfile.mkdtemp(prefix="rd-"), "f.txt")
    with open(path, "w") as out:
        out.write(text)
    return path


def test_feature_csv_keeps_names_as_text_and_finds_types(spark):
    path = _file(',Private,F.Undergrad,S.F.Ratio,perc.alumni\n007,Yes,10,12.5,3\n" B, ""x""",No,20,8.0,4\n')
    df = read_feature_csv(spark, path, "name")
    assert df.dtypes == [("name", "string"), ("private", "string"), ("f_undergrad", "bigint"), ("sf_ratio", "double"), ("perc_alumni", "bigint")]
    assert sorted(map(tuple, df.collect())) == [(' B, "x"', "No", 20, 8.0, 4), ("007", "Yes", 10, 12.5, 3)]


def test_mixed_lines_are_sorted_by_kind_and_bad_ones_set_aside(spark):
    # Made-up lines of two kinds, with headers and six bad lines.
    path = _file('Q|Id,text\nQ|1,"a, ""b"""\nU|Id,name,age\nU|7, Ana ,\nQ|2,\nQ|x,c\nQ|3\nQ|3,c,d\nZ|1,2\nnothing\n\nU|1.5,a,2\nU|8,b,old\n')
    kinds = {"Q": RecordKind(T.StructType.fromDDL("Id long, text string")), "U": RecordKind(T.StructType.fromDDL("Id long, name string, age int"))}
    tables, bad = split_records(spark, path, kinds)
    assert sorted(map(tuple, tables["Q"].collect())) == [(1, 'a, "b"'), (2, None)]
    assert sorted(map(tuple, tables["U"].collect())) == [(7, " Ana ", None), (8, "b", None)]
    assert {r.line: r.reason for r in bad.collect()} == {
        "Q|x,c": "Id is not a whole number", "U|1.5,a,2": "Id is not a whole number", "Q|3": "wrong number of fields", "Q|3,c,d": "wrong number of fields",
        "Z|1,2": "unknown kind", "nothing": "unknown kind", "": "unknown kind"}
