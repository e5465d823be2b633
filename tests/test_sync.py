"""Laws of the sync jobs: replays add nothing, versions equal past states, and
changes turn the gold table before a run into that after it."""

from __future__ import annotations

from collections import Counter

import pytest

from fitlake.plans import inputs, pipeline
from fitlake.plans.layers import vehicle_batch
from fitlake.sources.snapshots import SnapshotTable


@pytest.fixture(scope="module")
def few_runs(spark, data_root, tmp_path_factory):
    """The smallest tables with only four sync runs."""
    folder = str(tmp_path_factory.mktemp("few-runs"))
    for name in ("fitment_feed", "feed_payloads", "catalog_rows", "code_aliases"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table = table.where("lote in (3, 4, 6, 7)") if name == "fitment_feed" else table
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_stopped_replay_goes_on_where_it_stopped(spark, few_runs, scratch, monkeypatch):
    feed, whole = inputs.feed(spark, few_runs), SnapshotTable.merge

    def stops(self, batch, label=None):
        if label == "6":
            raise RuntimeError("stopped")
        return whole(self, batch, label)

    monkeypatch.setattr(SnapshotTable, "merge", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.vehicles_lote_replay(spark, few_runs, lake=scratch)
    monkeypatch.setattr(SnapshotTable, "merge", whole)
    assert rows(pipeline.vehicles_lote_replay(spark, few_runs, lake=scratch)) == rows(vehicle_batch(feed))


def test_a_replay_merges_only_what_a_run_changes(spark):
    runs = [(1, "a"), (2, "a"), (4, "b"), (5, None), (6, None), (7, "b")]
    per_run = spark.createDataFrame(
        [(lote, 2020, None, "C", "m", "n", maker) for lote, maker in runs],
        "lote long, ano long, complemento string, codigo_fabricante string, marca string, modelo string, fabricante string",
    )
    assert sorted(r.lote for r in pipeline.without_repeats(per_run).collect()) == [1, 4, 5, 7]
