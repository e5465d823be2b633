"""Single-operator edge cases (small rows built here, odd ones included)."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitlake.functions.keys import surrogate_key
from fitlake.functions.numbers import parse_decimal, round_half_away
from fitlake.functions.text import slugify
from fitlake.operators import joins
from fitlake.operators.aggregates import latest_per_key, top_k_with_ties
from fitlake.operators.columns import slug_columns
from fitlake.operators.graph import connected_components
from fitlake.operators.joins import attach_matches
from fitlake.operators.merge import DuplicateKeyError, upsert
from fitlake.operators.reshape import explode_delimited, pivot_attributes
from fitlake.sources.tables import tasks_for


def test_slug_with_hyphen_separator(spark):
    df = spark.createDataFrame([(1, 2)], ["dt_insert", "Peso Líquido (kg)"])
    assert slug_columns(df, sep="-").columns == ["dt-insert", "peso-liquido-kg"]


def test_slug_clash_names_both_columns(spark):
    df = spark.createDataFrame([(1, 2)], ["Código", "codigo"])
    with pytest.raises(ValueError, match="Código.*codigo"):
        slug_columns(df)


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_slugging_is_idempotent(name):
    once = slugify(name)
    assert slugify(once) == once
    assert set(once) <= set("abcdefghijklmnopqrstuvwxyz0123456789_")


def test_explode_keeps_empty_tokens_and_spaces(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a||b|"), (4, "a | a")], "k int, v string")
    got = sorted((r.k, r.v) for r in explode_delimited(df, "v", "|").collect())
    assert got == [(2, ""), (3, ""), (3, ""), (3, "a"), (3, "b"), (4, " a"), (4, "a ")]
    kept = explode_delimited(df, "v", "|", keep_null=True).where("k = 1").collect()
    assert [(r.k, r.v) for r in kept] == [(1, None)]


def test_pivot_takes_smallest_non_null_value(spark):
    df = spark.createDataFrame(
        [("p", "x", None), ("p", "x", "2"), ("p", "x", "1"), ("q", None, "9")], "k string, n string, v string"
    )
    rows = {r.k: r.x for r in pivot_attributes(df, ["k"], "n", "v", {"x": "x"}).collect()}
    assert rows == {"p": "1", "q": None}


def test_safe_key_separates_what_concatenation_merges(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c")], "a string, b string")
    got = df.select(
        surrogate_key(["a", "b"]).alias("safe"), surrogate_key(["a", "b"], encoding="concat").alias("plain")
    ).collect()
    assert got[0].plain == got[1].plain
    assert len({r.safe for r in got}) == 4
    assert got[2].plain is None and got[2].safe is not None
    assert all(len(r.safe) == 64 and r.safe == r.safe.lower() for r in got)


def test_safe_key_is_injective_on_random_tuples(spark):
    import random

    rng = random.Random(5)
    alphabet = ["a", "b", "1", ":", "N", "", "é"]
    tuples = set()
    while len(tuples) < 400:
        tuples.add(tuple(None if rng.random() < 0.2 else "".join(rng.choices(alphabet, k=rng.randint(0, 3))) for _ in range(3)))
    df = spark.createDataFrame(list(tuples), "a string, b string, c string")
    assert df.select(surrogate_key(["a", "b", "c"]).alias("id")).distinct().count() == len(tuples)


def test_decimal_comma_parsing(spark):
    values = ["12,5", ",5", "1.234", "1.234,5", "10 cm", "", " 7 ", "n/d", None, "-3,25", "5f", "1_000"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(parse_decimal("v").alias("p")).collect()]
    want = [12.5, 0.5, 1.234, None, None, None, 7.0, None, None, -3.25, None, None]
    assert [None if g is None else round(g, 4) for g in got] == want
    thousands = df.select(parse_decimal("v", thousands=".").alias("p")).collect()
    assert round(thousands[3].p, 1) == 1234.5 and round(thousands[2].p) == 1234


def test_rounding_judges_the_exact_float32_value(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1.15,), (2.45,), (None,)], "v float")
    got = [r.r for r in df.select(round_half_away("v", 1).alias("r")).collect()]
    assert [None if g is None else round(g, 4) for g in got] == [0.3, 0.3, 1.1, 2.5, None]
    assert dict(df.select(round_half_away("v", 1).alias("r")).dtypes)["r"] == "float"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([("k1", "old"), ("k2", "keep")], "k string, v string")
    source = spark.createDataFrame([("k1", "new"), ("k3", "add")], "k string, v string")
    merged = upsert(target, source, ["k"])
    assert _rows(merged) == [("k1", "new"), ("k2", "keep"), ("k3", "add")]
    assert _rows(upsert(merged, source, ["k"])) == _rows(merged)
    assert _rows(upsert(target, source, ["k"], delete_missing=True)) == [("k1", "new"), ("k3", "add")]


def test_upsert_null_keys_match_each_other(spark):
    target = spark.createDataFrame([(None, "x")], "k string, v string")
    source = spark.createDataFrame([(None, "y")], "k string, v string")
    assert _rows(upsert(target, source, ["k"])) == [(None, "y")]


def test_upsert_without_target_and_duplicate_keys(spark):
    source = spark.createDataFrame([("k1", "a", 1), ("k1", "b", 2)], "k string, v string, o int")
    assert _rows(upsert(None, source, ["k"], order_by=["o"])) == [("k1", "b", 2)]
    with pytest.raises(DuplicateKeyError):
        upsert(None, source, ["k"], on_duplicate="error")


def test_upsert_only_newer_is_order_independent(spark):
    rows = [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 1, "x")]
    schema = "k string, o int, v string"
    one = upsert(None, spark.createDataFrame(rows, schema), ["k"], order_by=["o"])
    late = upsert(
        upsert(None, spark.createDataFrame(rows[:1], schema), ["k"], order_by=["o"]),
        spark.createDataFrame(rows[1:], schema), ["k"], order_by=["o"], only_newer=True,
    )
    assert _rows(one) == _rows(late) == [("j", 1, "x"), ("k", 3, "c")]


def test_latest_per_key_breaks_ties_on_other_columns(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 1, "b"), ("k", 0, "z")], "k string, o int, v string")
    assert _rows(latest_per_key(df, ["k"], ["o"])) == [("k", 1, "b")]


def test_large_tables_are_shared_by_more_tasks(spark, scratch, monkeypatch):
    spark.range(1000).selectExpr("id % 10 as code2", "id").write.parquet(f"{scratch}/a b")
    right, left = spark.read.parquet(f"{scratch}/a b"), spark.range(20).withColumnRenamed("id", "code")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks_for(right) == usual
    assert tasks_for(right, bytes_a_task=100) > usual and tasks_for(right, bytes_a_task=100) % usual == 0
    monkeypatch.setattr(joins, "tasks_for", lambda df: 7 * usual)
    got = attach_matches(left, right, "code", "code2")
    assert got.count() == 1010
    assert "hashpartitioning(__rk" in plan_text(got) and f", {7 * usual})" in plan_text(got)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_attach_matches_equals_left_outer_join(spark):
    left = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "Z"), (5, "A")], "i int, code string")
    right = spark.createDataFrame([("A", 10), ("A", 11), ("B", 20), (None, 99)], "code2 string, v int")
    got = attach_matches(left, right, "code", "code2")
    want = left.join(right, left["code"] == right["code2"], "left").drop("code2")
    assert _rows(got) == _rows(want)
    assert got.columns == ["i", "code", "v"]


def test_top_k_keeps_boundary_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 1)], "g string, n int")
    got = _rows(top_k_with_ties(df, "n", 2).select("g", "n", "posicao"))
    assert got == [("a", 5, 1), ("b", 4, 2), ("c", 4, 2)]
    assert _rows(top_k_with_ties(df, "n", 10).select("g")) == [("a",), ("b",), ("c",), ("d",), ("e",)]
    assert top_k_with_ties(df.where("n > 9"), "n", 3).count() == 0


def test_empty_struct_max_and_maxima(spark):
    from fitlake.operators.aggregates import column_maxima

    empty = spark.createDataFrame([], "a string, n int")
    assert [tuple(r) for r in column_maxima(empty, ["a", "n"]).collect()] == [(None, None)]


def test_row_hash_ignores_excluded_columns(spark):
    from fitlake.functions.keys import row_hash

    df = spark.createDataFrame([("a", "b", "f1"), ("a", "b", "f2"), ("a", None, "f1")], "x string, y string, arquivo string")
    hashes = [r.h for r in df.select(row_hash(df, exclude=["arquivo"]).alias("h")).collect()]
    assert hashes[0] == hashes[1] != hashes[2]


def test_table_round_trip_replaces_schema(spark, scratch):
    from fitlake.sources.tables import overwrite_table, read_table

    first = spark.createDataFrame([(1, "a")], "k int, v string")
    overwrite_table(first, "t_round_trip", f"{scratch}/t")
    second = spark.createDataFrame([("x", 2.5, True)], "k string, w double, b boolean")
    back = overwrite_table(second, "t_round_trip", f"{scratch}/t")
    assert back.columns == ["k", "w", "b"] and back.count() == 1
    assert read_table(spark, f"{scratch}/t").count() == 1
    assert read_table(spark, "t_round_trip").columns == ["k", "w", "b"]


def test_components_of_chains_and_stars(spark):
    edges = [(k + 1, k) for k in range(30)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 120)}
