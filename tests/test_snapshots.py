"""Versioned tables: merges write only what they touch, versions share files,
and a failure leaves the table as it was."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fitlake.sources.snapshots import SnapshotTable
from fitlake.sources.tables import export_files, overwrite_table, read_table, root_for_inputs


@pytest.fixture()
def table(spark, scratch):
    table = SnapshotTable(spark, "t_versions", f"{scratch}/t", keys=["id"], buckets=8)
    table.commit(spark.range(100).selectExpr("cast(id as string) as id", "'old' as v"), label="1")
    return table


def batch(spark, *ids, v="new"):
    return spark.createDataFrame([(i, v) for i in ids], "id string, v string")


def test_small_merges_leave_other_buckets_alone(spark, table):
    before = table.latest()
    rows = {r.id: r.v for r in table.merge(batch(spark, "7"), label="2").collect()}
    assert rows == {str(k): "new" if k == 7 else "old" for k in range(100)}
    changed = [b for b, folder in table.latest().folders.items() if before.folders[b] != folder]
    assert len(changed) == 1
    table.merge(batch(spark, "x", None))
    table.merge(batch(spark, None, v="again"))
    assert table.current().where("id is null").collect() == [(None, "again")] and table.current().count() == 102


def test_merges_into_a_large_bucket_write_only_their_rows(spark, scratch):
    table = SnapshotTable(spark, None, f"{scratch}/large", buckets=1)
    table.commit(spark.range(100_000).selectExpr("cast(id as string) as id", "'old' as v"))
    (first,) = table.latest().folders["0"]
    table.merge(batch(spark, "7", "8", None))
    table.merge(batch(spark, "7", None, "x", v="newer"))
    assert table.latest().folders["0"][0] == first and len(table.latest().folders["0"]) == 3
    changed = {(r.id, r.v) for r in table.current().where("v != 'old'").collect()}
    assert changed == {("7", "newer"), ("8", "new"), (None, "newer"), ("x", "newer")}
    assert table.current().count() == 100_002
    table.merge(spark.range(90_000).selectExpr("cast(id as string) as id", "'last' as v"))
    assert len(table.latest().folders["0"]) == 1 and table.current().where("v = 'last'").count() == 90_000
    assert table.current().count() == 100_002


def test_a_failed_merge_keeps_the_table(spark, table):
    opened = table.current()
    broken = batch(spark, "7", "8").withColumn("v", F.raise_error(F.lit("broken")).cast("string"))
    with pytest.raises(Exception, match="broken"):
        table.merge(broken)
    assert len(table.versions()) == 1 and table.current().where("v = 'old'").count() == opened.count() == 100


def test_versions_stay_readable_until_they_are_given_up(spark, table):
    for label in ("2", "3", "4"):
        table.merge(batch(spark, "7", v=label), label=label)
    opened = table.as_of("3")
    table.keep_last(2)
    table.keep_last(2)
    assert [v.label for v in table.versions()] == ["3", "4"]
    assert opened.where("v = '3'").count() == 1 and table.as_of("4").where("v = '4'").count() == 1
    with pytest.raises(LookupError):
        table.as_of("2")
    assert table.unneeded() == []
    again = SnapshotTable(spark, "t_versions", table.root)
    again.keep_last(1)
    assert len(again.unneeded()) == 1 and again.current().count() == 100


def test_tables_can_start_from_others_and_be_empty(spark, table, scratch):
    other = SnapshotTable(spark, "t_other", f"{scratch}/other")
    other.start_from(table)
    other.merge(batch(spark, "7", "new"))
    assert other.current().count() == 101 and table.current().where("v = 'new'").count() == 0
    empty = SnapshotTable(spark, "t_empty", f"{scratch}/empty")
    assert empty.current() is None
    empty.commit(batch(spark, "a").limit(0))
    assert empty.current().count() == 0 and empty.merge(batch(spark, "a")).count() == 1


def test_overwriting_keeps_open_results(spark, scratch):
    opened = overwrite_table(spark.range(5), None, f"{scratch}/t")
    overwrite_table(spark.range(3), None, f"{scratch}/t")
    assert opened.count() == 5 and read_table(spark, f"{scratch}/t").count() == 3


def test_replaced_inputs_get_a_new_folder(spark, scratch):
    source = f"{scratch}/in"
    spark.range(3).repartition(1).write.parquet(source)
    first = root_for_inputs(spark, f"{scratch}/a", [source])
    growing = root_for_inputs(spark, f"{scratch}/b", [source], may_grow=True)
    assert first == root_for_inputs(spark, f"{scratch}/a", [source])
    spark.range(9).write.mode("append").parquet(source)
    assert first != root_for_inputs(spark, f"{scratch}/a", [source])
    assert growing == root_for_inputs(spark, f"{scratch}/b", [source], may_grow=True)
    spark.range(9).write.mode("overwrite").parquet(source)
    assert growing != root_for_inputs(spark, f"{scratch}/b", [source], may_grow=True)


def test_exports_hold_exactly_the_files_asked_for(spark, scratch):
    for rows, files in ((5, 5), (1000, 7), (0, 1), (2, 1)):
        back = export_files(spark.range(rows).withColumnRenamed("id", "a-b"), f"{scratch}/e", files)
        found = [f for f in spark.sparkContext._jvm.java.io.File(f"{scratch}/e").list() if f.endswith(".parquet")]
        assert len(found) == files and back.columns == ["a_b"] and back.count() == rows
    with pytest.raises(ValueError):
        export_files(spark.range(2), f"{scratch}/e", 5)
    assert spark.read.parquet(f"{scratch}/e").count() == 2


def test_replacing_rows_writes_only_what_goes_and_comes(spark, scratch):
    table = SnapshotTable(spark, None, f"{scratch}/replaced", keys=["id"], buckets=0)
    table.commit(spark.range(50_000).selectExpr("cast(id % 40000 as string) as id", "'old' as v"))
    (first,) = table.latest().folders["0"]
    gone = spark.createDataFrame([("7",), ("8",), ("none",)], "id string")
    table.replace(table.latest(), gone, batch(spark, "7", "7", "9", None))
    table.replace(table.latest(), batch(spark, None).select("id"), batch(spark, "9", v="newer"))
    assert table.latest().folders["0"][0] == first and len(table.latest().folders["0"]) == 3
    few = sorted((r.id, r.v) for r in table.current().where("id is null or id in ('7', '8', '9', 'none')").collect())
    assert few == [("7", "new"), ("7", "new"), ("9", "new"), ("9", "newer"), ("9", "old"), ("9", "old")]
    assert table.current().count() == 50_000 - 4 + 4


def test_rows_dealt_by_key_columns_are_not_shuffled_again(spark, scratch):
    table = SnapshotTable(spark, None, f"{scratch}/dealt", keys=["a", "b"], buckets=4)
    rows = spark.range(1000).selectExpr("cast(id % 50 as string) as a", "id as b")
    table.commit(rows.repartition(4, "a"), dealt_by=["a"])
    files = [f for f in table.current().inputFiles()]
    assert len(files) == len(table.latest().folders) == 4
    table.merge(spark.createDataFrame([("7", 7), ("x", 1)], "a string, b bigint"))
    assert table.current().count() == 1001
