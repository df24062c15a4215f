from pyspark.sql import functions as F
from pyspark.sql import types as T

from workflux.operators.dedupe import distinct_rows, keep_first_per_key
from workflux.operators.shape import (add_constants, clean_null_tokens, column_or_default, columns_first,
                                      conform_schema, drop_empty_columns, drop_unnamed, fill_nulls, insert_after,
                                      overwrite_where, rename_columns, select_existing)


def frame(spark):
    return spark.createDataFrame([(1, "a", None, "x"), (2, "N/A", None, None)],
                                 "src_ord long, b string, `Unnamed: 3` string, c string")


def test_select_and_rename_ignore_absent(spark):
    df = frame(spark)
    assert select_existing(df, ["c", "zz", "b"]).columns == ["c", "b"]
    assert rename_columns(df, {"b": "bee", "zz": "q"}).columns == ["src_ord", "bee", "Unnamed: 3", "c"]


def test_reorder(spark):
    df = frame(spark)
    assert columns_first(df, ["c", "zz", "b"]).columns == ["c", "b", "src_ord", "Unnamed: 3"]
    assert insert_after(df, "c", "src_ord").columns == ["src_ord", "c", "b", "Unnamed: 3"]


def test_conform_adds_typed_nulls_and_drops_extras(spark):
    schema = T.StructType([T.StructField("c", T.StringType()), T.StructField("n", T.LongType())])
    out = conform_schema(frame(spark), schema, keep=["src_ord"])
    assert out.columns == ["src_ord", "c", "n"]
    assert out.schema["n"].dataType == T.LongType()
    assert [tuple(r) for r in out.orderBy("src_ord").collect()] == [(1, "x", None), (2, None, None)]


def test_constants_defaults_and_overwrites(spark):
    df = frame(spark)
    out = add_constants(df, {"k": "v"}).select(
        "src_ord", "k", column_or_default(df, "c", "dflt").alias("c1"),
        column_or_default(df, "absent", "dflt").alias("c2"))
    assert [tuple(r) for r in out.orderBy("src_ord").collect()] == [(1, "v", "x", "dflt"), (2, "v", None, "dflt")]
    filled = fill_nulls(df, {"c": "none", "absent": "?"})
    assert [r["c"] for r in filled.orderBy("src_ord").collect()] == ["x", "none"]
    over = overwrite_where(df, "b", F.col("src_ord") == 2, "two")
    assert [r["b"] for r in over.orderBy("src_ord").collect()] == ["a", "two"]


def test_drop_unnamed_and_empty_columns(spark):
    df = frame(spark)
    assert drop_unnamed(df).columns == ["src_ord", "b", "c"]
    assert drop_empty_columns(df, ["b", "Unnamed: 3", "c"]).columns == ["src_ord", "b", "c"]
    assert clean_null_tokens(df).orderBy("src_ord").collect()[1]["b"] is None


def test_first_per_key_and_distinct_keep_source_order(spark):
    rows = [(5, "k1", "late"), (1, "k1", "early"), (2, None, "n1"), (3, None, "n2"), (4, "k2", "only"),
            (6, "k2", "only")]
    df = spark.createDataFrame(rows, "src_ord long, key string, v string")
    firsts = keep_first_per_key(df, "key").orderBy("src_ord").collect()
    assert [(r["src_ord"], r["v"]) for r in firsts] == [(1, "early"), (2, "n1"), (4, "only")]
    distinct = distinct_rows(df, ["key", "v"]).orderBy("src_ord").collect()
    assert [r["src_ord"] for r in distinct] == [1, 2, 3, 4, 5]
