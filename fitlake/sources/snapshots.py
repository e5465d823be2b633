"""Versioned tables that are rewritten from their own content.

Rows lie in buckets by a hash of their key.  A merge writes only its own rows,
as one more layer of the buckets that they fall into, then records a new
version: a small marker that names the layers of every bucket.  Readers take
each key from its newest layer.  Once the later layers of a bucket have half
the size of its first one, the merge writes that bucket anew as one layer, so
many merges together write a small multiple of the table, not the table each
time.  Replacing rows works the same way: the layer also names the keys that
go.  Versions share the files that they have in common.  A failure before
the marker is written leaves the table as it was, readers never see a
half-written version, and an earlier version stays readable until it is
removed.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fitlake.operators.merge import without_keys
from fitlake.sources.tables import (
    folder_names,
    folder_size,
    marker_versions,
    packed,
    read_marker,
    remove_own_folder,
    write_marker,
)

BUCKET = "key_bucket"
AGE = "__age"

# In a layer: true for a key whose earlier rows go, false for a row that leaves
# earlier ones alone; rows of a merge have none, and replace those of their key.
GONE = "__gone"

# A bucket has at most so many layers, so that many small merges leave few files.
MOST_LAYERS = 8


class Version(NamedTuple):
    """``folders``: where the layers of each bucket lie, oldest first.
    ``by``: the columns whose hash gives a row's bucket.
    ``label``: what the writer called the version, such as its sync run."""

    number: int
    label: str | None
    buckets: int
    by: list[str]
    folders: dict[str, list[str]]
    schema: str

    def all_folders(self) -> set[str]:
        return {folder for layers in self.folders.values() for folder in layers}


class SnapshotTable:
    """A table at ``root``, one row per ``keys`` if it is merged into.
    ``name`` (None: no name) gives the latest version's rows in SQL.

    ``buckets`` counts for a new table (default: the session's shuffle
    partitions, so that a bucket is about one task's work); with 0, all rows
    form one bucket and are written by the tasks that made them, which suits a
    large table with few changes.  ``keep`` removes
    all but so many versions after each commit, as far as this object wrote
    them."""

    def __init__(
        self, spark: SparkSession, name: str | None, root: str, format: str = "parquet", keys: Sequence[str] = ("id",),
        buckets: int | None = None, keep: int | None = None,
    ):
        self.spark, self.name, self.root, self.format, self.keys = spark, name, root.rstrip("/"), format, list(keys)
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) if buckets is None else buckets
        self.keep = keep
        self._written: set[str] = set()

    # -- reading ---------------------------------------------------------------

    def version(self, number: int) -> Version:
        return Version(number, **json.loads(read_marker(self.spark, f"{self.root}/_versions", number)))

    def versions(self) -> list[Version]:
        """The readable versions, oldest first."""
        oldest = int(read_marker(self.spark, f"{self.root}/_oldest") or 0)
        return [self.version(n) for n in marker_versions(self.spark, f"{self.root}/_versions") if n >= oldest]

    def latest(self) -> Version | None:
        numbers = marker_versions(self.spark, f"{self.root}/_versions")
        return self.version(numbers[-1]) if numbers else None

    def read(self, version: Version, buckets: Sequence[str] | None = None) -> DataFrame:
        """The rows of ``version``, or those in some of its buckets."""
        schema = StructType.fromJson(json.loads(version.schema))
        found = [layers for b, layers in sorted(version.folders.items()) if buckets is None or b in buckets]
        if not found:
            return self.spark.createDataFrame([], schema)

        marked = StructType([*schema.fields, StructField(GONE, BooleanType())])

        def load(folders: list[str]) -> DataFrame:
            return self.spark.read.schema(marked).format(self.format).load(folders)

        def present(rows: DataFrame) -> DataFrame:
            return rows.where(~F.coalesce(F.col(GONE), F.lit(False))).select(*schema.names)

        first, later = present(load([layers[0] for layers in found])), [layers[1:] for layers in found]
        by_age = [load([x[k] for x in later if len(x) > k]) for k in range(max(map(len, later)))]
        if not by_age:
            return first
        replaces = F.coalesce(F.col(GONE), F.lit(True))
        newest = by_age[0]
        if len(by_age) > 1:
            aged = reduce(DataFrame.unionByName, [rows.withColumn(AGE, F.lit(k)) for k, rows in enumerate(by_age)])
            since = F.max(F.when(replaces, F.col(AGE))).over(Window.partitionBy(*self.keys))
            newest = aged.withColumn("__since", since).where(F.col("__since").isNull() | (F.col(AGE) >= F.col("__since")))
        changed = reduce(DataFrame.unionByName, [rows.where(replaces).select(*self.keys) for rows in by_age])
        return without_keys(first, changed, self.keys).unionByName(present(newest))

    def current(self) -> DataFrame | None:
        """The latest version's rows, or None when nothing was committed."""
        latest = self.latest()
        return self.read(latest) if latest else None

    def as_of(self, label: str) -> DataFrame:
        """The rows of the latest readable version with that label."""
        found = [v for v in self.versions() if v.label == label]
        if not found:
            raise LookupError(f"{self.name} has no readable version {label!r}")
        return self.read(found[-1])

    # -- writing ---------------------------------------------------------------

    def _write(self, df: DataFrame, buckets: int, by: Sequence[str], dealt: bool = False) -> dict[str, str]:
        """The folder of each bucket that ``df`` has rows in.  ``dealt``: the
        rows of a bucket lie in one task already."""
        folder = f"{self.root}/commit={uuid.uuid4().hex}"
        if not buckets:
            packed(df.write, self.format).save(f"{folder}/{BUCKET}=0")
            self._written.add(f"{folder}/{BUCKET}=0")
            return {"0": f"{folder}/{BUCKET}=0"}
        # The hash by which Spark deals rows, so that rows dealt by these columns stay where they are.
        numbered = df.withColumn(BUCKET, F.pmod(F.hash(*by), F.lit(buckets)))
        out = numbered if dealt else numbered.repartitionById(buckets, F.col(BUCKET))
        packed(out.write, self.format).partitionBy(BUCKET).save(folder)
        names = [n for n in folder_names(self.spark, folder) if n.startswith(f"{BUCKET}=")]
        out = {n.partition("=")[2]: f"{folder}/{n}" for n in names}
        self._written.update(out.values())
        return out

    def _record(self, label: str | None, buckets: int, by: Sequence[str], folders: dict[str, list[str]], schema: str) -> DataFrame:
        content = {"label": label, "buckets": buckets, "by": list(by), "folders": folders, "schema": schema}
        number = write_marker(self.spark, f"{self.root}/_versions", json.dumps(content))
        if self.keep:
            self.keep_last(self.keep)
        rows = self.read(Version(number, **content))
        if self.name:
            rows.createOrReplaceTempView(self.name)
        return rows

    def commit(self, df: DataFrame, label: str | None = None, dealt_by: Sequence[str] = ()) -> DataFrame:
        """Make ``df`` the table's whole content.  If ``df`` comes from a
        shuffle by some of the key columns, ``dealt_by`` names them and saves
        another one."""
        by = dealt_by or self.keys
        return self._record(label, self.buckets, by, self._layers(self._write(df, self.buckets, by, bool(dealt_by))), df.schema.json())

    @staticmethod
    def _layers(written: dict[str, str]) -> dict[str, list[str]]:
        return {bucket: [folder] for bucket, folder in written.items()}

    def _is_deep(self, layers: list[str]) -> bool:
        """Whether the later layers of a bucket make up too much of it."""
        if len(layers) > MOST_LAYERS:
            return True
        first, *later = [folder_size(self.spark, folder) for folder in layers]
        return 2 * sum(later) >= first

    def merge(self, batch: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the rows whose key ``batch`` (one row per key) has, and add
        the others.  Only buckets with a row of the batch are written."""
        latest = self.latest()
        if latest is None:
            return self.commit(batch, label)
        columns = StructType.fromJson(json.loads(latest.schema)).names
        return self._add_layer(latest, batch.select(*columns), label)

    def _add_layer(self, base: Version, rows: DataFrame, label: str | None) -> DataFrame:
        staged = self._write(rows, base.buckets, base.by)
        folders = base.folders | {b: [*base.folders.get(b, []), folder] for b, folder in staged.items()}
        deep = [b for b in staged if len(folders[b]) > 1 and self._is_deep(folders[b])]
        if deep:
            merged = self.read(base._replace(folders=folders), deep)
            # A bucket that lost all its rows gets no folder.
            folders = {b: x for b, x in folders.items() if b not in deep} | self._layers(self._write(merged, base.buckets, base.by))
            for bucket in deep:
                self._remove(staged[bucket])
        return self._record(label, base.buckets, base.by, folders, base.schema)

    def replace(self, base: Version, gone: DataFrame, rows: DataFrame, label: str | None = None) -> Version:
        """A new version: ``base`` without the rows whose key is in ``gone``
        (the key columns, and those in ``base.by``), and with ``rows``.  Several
        rows may share a key.  Only these keys and rows are written."""
        names = StructType.fromJson(json.loads(base.schema)).names
        keys = gone.select(*dict.fromkeys([*self.keys, *base.by])).withColumn(GONE, F.lit(True))
        layer = rows.select(*names).withColumn(GONE, F.lit(False)).unionByName(keys, allowMissingColumns=True)
        self._add_layer(base, layer, label)
        return self.latest()

    def start_from(self, other: SnapshotTable) -> None:
        """Begin as the latest version of ``other``, sharing its files."""
        latest = other.latest()
        self._record(latest.label, latest.buckets, latest.by, latest.folders, latest.schema)

    # -- retention --------------------------------------------------------------

    def _remove(self, folder: str) -> None:
        if folder in self._written:
            remove_own_folder(self.spark, folder)
            self._written.discard(folder)

    def keep_last(self, count: int) -> None:
        """Give up all but the last ``count`` versions for good, and delete
        the files that only they needed.

        This object deletes only files that it wrote itself; ``unneeded``
        lists the others."""
        if count < 1:
            raise ValueError("at least one version must stay")
        versions = self.versions()
        if len(versions) <= count:
            return
        kept = versions[-count:]
        write_marker(self.spark, f"{self.root}/_oldest", str(kept[0].number))
        needed = set().union(*(v.all_folders() for v in kept))
        for folder in set().union(*(v.all_folders() for v in versions[:-count])) - needed:
            self._remove(folder)

    def unneeded(self) -> list[str]:
        """Bucket folders below ``root`` that no readable version needs: those
        of versions that another process wrote, and of runs that stopped."""
        needed = set().union(*(v.all_folders() for v in self.versions()))
        commits = [f"{self.root}/{n}" for n in folder_names(self.spark, self.root) if n.startswith("commit=")]
        found = [f"{c}/{n}" for c in commits for n in folder_names(self.spark, c) if n.startswith(f"{BUCKET}=")]
        return sorted(set(found) - needed)
