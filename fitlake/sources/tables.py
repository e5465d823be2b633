"""Reading and writing lake tables.

A table's folder holds one folder for each time it was written and a small
marker that names the current one.  Writing never touches what readers have
open: a result read earlier stays readable after any later job.  Superseded
folders stay until an operator removes them (``superseded`` lists them).
One writer per table is assumed.  Tables that grow by merges are kept by
``fitlake.sources.snapshots``.

File-system access goes through Hadoop's ``FileSystem`` so the same code
works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import json
import math
import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fitlake.session import checkpoint_root

CURRENT = "_current"
ORDER = "__order"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name_or_path: str, format: str = "parquet") -> DataFrame:
    """A catalog table by name, or a folder by path: what ``overwrite_table``
    wrote there last, or the folder's files as they are."""
    if "/" in name_or_path or ":" in name_or_path:
        current = read_marker(spark, f"{name_or_path}/{CURRENT}")
        return spark.read.format(format).load(current or name_or_path)
    return spark.table(name_or_path)


def packed(writer: DataFrameWriter, format: str) -> DataFrameWriter:
    """A writer for tables with long hash keys, which only codecs with
    entropy coding make smaller."""
    writer = writer.format(format)
    return writer.option("compression", "zstd") if format == "parquet" else writer


def overwrite_table(
    df: DataFrame, name: str | None, path: str, format: str = "parquet"
) -> DataFrame:
    """Replace the rows and schema of the table at ``path`` and register
    ``name`` for SQL.

    Written in parallel, one file per task, to a folder of its own; then the
    marker and the name move there.  Returns the table read back."""
    spark, folder = df.sparkSession, f"{path}/version={uuid.uuid4().hex}"
    packed(df.write, format).save(folder)
    write_marker(spark, f"{path}/{CURRENT}", folder)
    if name:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source=format)
    return spark.read.schema(df.schema).format(format).load(folder)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders that ``overwrite_table`` wrote at ``path`` before the current one."""
    current = read_marker(spark, f"{path}/{CURRENT}")
    return sorted(f"{path}/{n}" for n in folder_names(spark, path) if n.startswith("version=") and not (current or "").endswith(n))


def export_files(df: DataFrame, path: str, num_files: int = 1) -> DataFrame:
    """Plain Parquet folder holding exactly ``num_files`` data files, for a
    loader that cannot read a partitioned table.  Column names get ``_`` in
    place of ``-``.  Overwrite mode clears earlier exports at ``path``.

    Only this final hand-off is narrowed to ``num_files`` tasks; everything
    upstream runs at full parallelism.  Spark writes no file for an empty
    partition, so fewer rows than files (but for one file) raise an error and
    leave the earlier export as it was."""
    out = df.toDF(*[c.replace("-", "_") for c in df.columns])
    if num_files > 1:
        if len(out.limit(num_files).collect()) < num_files:
            raise ValueError(f"{num_files} files asked for fewer rows")
        # The first rows go to one file each, so that none stays empty.
        checkpoint_root(df.sparkSession)
        numbered = out.withColumn(ORDER, F.monotonically_increasing_id()).checkpoint()
        first = {i: r[0] for i, r in enumerate(numbered.select(ORDER).orderBy(ORDER).limit(num_files).collect())}
        known = F.create_map(*[x for i, place in first.items() for x in (F.lit(place).cast("long"), F.lit(i))])
        part = F.coalesce(known[F.col(ORDER)], F.pmod(F.xxhash64(ORDER), F.lit(num_files))).cast("int")
        dealt = numbered.withColumn("__part", part).repartitionById(num_files, F.col("__part")).drop("__part", ORDER)
    else:
        dealt = out.repartition(1)
    dealt.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- file-system helpers ---------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def tasks_for(df: DataFrame, bytes_a_task: int = 4 << 20) -> int:
    """How many tasks should share the rows of ``df`` after a shuffle: the
    session's shuffle partitions, or a multiple of them once the files that
    ``df`` reads hold more than ``bytes_a_task`` for each.

    A fixed number would let the memory of a task grow with the table."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = 0
    for file in df.inputFiles():
        # Names come as URIs, in which some characters are escaped.
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(file))
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += int(fs.getFileStatus(jpath).getLen())
    return partitions * max(1, math.ceil(total / (bytes_a_task * partitions)))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly below ``path``; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def folder_size(spark: SparkSession, path: str) -> int:
    """The bytes of all files below ``path``."""
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Path, length and change time of the file ``path``, or of each file in
    the folder, as text.  A file that is replaced has another state; files
    that Spark does not read (``_SUCCESS``) are left out."""
    fs, jpath = _fs(spark, path)
    listed = str(spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(jpath)))
    found = re.findall(r"path=([^;]*); isDirectory=\w+; (?:length=(\d+); )?.*?modification_time=(\d+);", listed)
    return sorted("|".join(state) for state in found if state[0].rpartition("/")[2][:1] not in ("_", "."))


def root_for_inputs(spark: SparkSession, root: str, paths: list[str], may_grow: bool = False) -> str:
    """The folder below ``root`` for results over the files at ``paths``.

    The same files give the same folder; once a file changes, later results
    get a new one.  With ``may_grow``, further files keep the folder, for jobs
    that go on where they stopped."""
    now = sorted(state for path in paths for state in file_states(spark, path))
    known = json.loads(read_marker(spark, f"{root}/_inputs") or '{"files": null, "generation": 0}')
    same = known["files"] is not None and (set(known["files"]) <= set(now) if may_grow else known["files"] == now)
    generation = known["generation"] + (not same)
    if known["files"] != now:
        write_marker(spark, f"{root}/_inputs", json.dumps({"files": now, "generation": generation}))
    return f"{root}/inputs-{generation}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (callers
    pass only paths they created, never input or configured paths)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def marker_versions(spark: SparkSession, path: str) -> list[int]:
    fs, jdir = _fs(spark, path)
    if not fs.exists(jdir):
        return []
    names = [str(st.getPath().getName()) for st in fs.listStatus(jdir)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def write_marker(spark: SparkSession, path: str, text: str = "") -> int:
    """Record a new value for the marker ``path``; returns its version.

    A marker is a folder of numbered versions; each write creates the next
    version file and never touches older ones, so a crash at any point
    leaves either the old or the new value readable (file creation is
    atomic on HDFS, local disks and object stores).  Creating a version
    that already exists fails, which exposes a second concurrent writer."""
    versions = marker_versions(spark, path)
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    version = versions[-1] + 1 if versions else 0
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/v={version:012d}")
    stream = fs.create(target, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    return version


def read_marker(spark: SparkSession, path: str, version: int | None = None) -> str | None:
    """The latest value of the marker ``path``, or that of one ``version``;
    None if never written."""
    if version is None:
        versions = marker_versions(spark, path)
        if not versions:
            return None
        version = versions[-1]
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path}/v={version:012d}"))
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 4096, True)
    return bytes(out.toByteArray()).decode("utf-8")
