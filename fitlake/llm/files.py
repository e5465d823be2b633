"""Sharded binary files written by Spark tasks on shared storage.

A task writes under a name that no other attempt uses and reports the file
as a row.  When all rows are known, each file gets its final name, which
depends only on its place in the order, and the manifest lists the files.
Readers go by the manifest, so files of failed attempts are never read;
they lie in a folder that the writer made and removes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.llm.common import stored
from fitlake.sources.tables import remove_own_folder

MANIFEST = "shard int, part int, unfinished string, records long, units long, bytes long"
_MANIFEST = pa.schema(
    [("shard", pa.int32()), ("part", pa.int32()), ("unfinished", pa.string()), ("records", pa.int64()), ("units", pa.int64()), ("bytes", pa.int64())]
)
FINAL = "file string, shard int, part int, records long, units long, bytes long"


@dataclass
class OpenFile:
    """A file being written; ``units`` counts what the format measures."""

    stream: pa.NativeFile
    name: str
    shard: int
    part: int
    records: int = 0
    units: int = 0
    bytes: int = 0
    index: list = field(default_factory=list)

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.bytes += len(data)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_files(
    ordered: DataFrame,
    folder: str,
    suffix: str,
    add: Callable[[OpenFile, dict], None],
    begin: Callable[[OpenFile], None],
    end: Callable[[OpenFile], None],
    roll_bytes: int,
) -> DataFrame:
    """Write the rows of ``ordered`` (with an integer column ``shard`` by
    which its partitions are sorted) into files of about ``roll_bytes``.

    ``add`` writes one row; ``begin`` and ``end`` write what stands at a
    file's ends.  Returns the manifest, which is also kept in ``folder``."""
    unfinished = f"{folder}/unfinished"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(unfinished)
        system.create_dir(path, recursive=True)
        now: OpenFile | None = None

        def done(file: OpenFile) -> pa.RecordBatch:
            end(file)
            file.stream.close()
            row = [file.shard, file.part, file.name, file.records, file.units, file.bytes]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _MANIFEST, strict=True)], schema=_MANIFEST)

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    if now and (now.shard != row["shard"] or now.bytes >= roll_bytes):
                        yield done(now)
                        now = OpenFile(None, "", row["shard"], now.part + 1 if now.shard == row["shard"] else 0)
                    elif not now:
                        now = OpenFile(None, "", row["shard"], 0)
                    if now.stream is None:
                        now.name = uuid.uuid4().hex
                        now.stream = system.open_output_stream(f"{path}/{now.name}", compression=None)
                        begin(now)
                    add(now, row)
                    now.records += 1
        if now:
            yield done(now)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            names = []
            for row in batch.to_pylist():
                name = f"{row['shard']:06d}-{row['part']:05d}{suffix}"
                source = f"{path}/unfinished/{row['unfinished']}"
                if system.get_file_info(source).type != fs.FileType.NotFound:
                    system.move(source, f"{path}/{name}")
                names.append(name)
            kept = [batch.column(c) for c in ("shard", "part", "records", "units", "bytes")]
            yield pa.record_batch([pa.array(names, pa.string()), *kept], names=["file", "shard", "part", "records", "units", "bytes"])

    written = stored(ordered.mapInArrow(write, MANIFEST))
    written.mapInArrow(finish, FINAL).write.json(f"{folder}/manifest")
    remove_own_folder(ordered.sparkSession, unfinished)
    return manifest(ordered.sparkSession, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of ``folder`` as its writer listed them."""
    return spark.read.schema(FINAL).json(f"{folder}/manifest")


def read_files(
    files: DataFrame, folder: str, read: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """The rows that ``read`` makes of each file in the manifest ``files``,
    one file to a task."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with system.open_input_file(f"{path}/{entry['file']}") as stream:
                    yield from read(stream, entry)

    spread = files.repartition(max(1, files.count()))
    return spread.where(F.col("records") > 0).mapInArrow(rows, schema)
