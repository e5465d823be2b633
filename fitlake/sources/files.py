"""Landing-zone files: CSV files and catalogue workbooks.

CSV files are read with every column as text (no inference), so codes keep
their leading zeros.  An empty unquoted field is NULL while a quoted empty
field (``""``) is the empty string: the parser's NULL marker is set to a
character that never occurs in text (NUL), so only truly empty fields map
to it.

Workbooks (``.xlsx``) are decoded on executors: Spark lists the folder
with the ``binaryFile`` source, each task receives whole files and a
pandas-batched function reads the first sheet's cells from the workbook's
XML parts.  Workbooks are parallel across files; one workbook must fit in
a task's memory.  A file that cannot be decoded fails the job with its
path in the message.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV files with a header line, every column as text."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8")
    reader = reader.option("multiLine", True).option("escape", '"').option("nullValue", "\u0000")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


# -- workbooks -----------------------------------------------------------------


def _unescape(text: str) -> str:
    """Undo the ``_xHHHH_`` escapes workbooks use for control characters."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = next(workbook.iter(f"{_MAIN}sheet"))
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, row by row (missing cells as None)."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_unescape(_text_of(si)) for si in root.iter(f"{_MAIN}si")]
    sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    rows = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells: dict[int, str | None] = {}
        for position, cell in enumerate(row.iter(f"{_MAIN}c")):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else position
            kind = cell.get("t")
            value = cell.find(f"{_MAIN}v")
            if kind == "s":
                text = shared[int(value.text)] if value is not None else None
            elif kind == "inlineStr":
                inline = cell.find(f"{_MAIN}is")
                text = _unescape(_text_of(inline)) if inline is not None else None
            else:
                text = _unescape(value.text) if value is not None and value.text is not None else None
            cells[col] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _filled(header: Sequence[str | None]) -> list[str]:
    """Header cells as text, without the empty ones at the right end."""
    cells = [c or "" for c in header]
    while cells and not cells[-1]:
        cells.pop()
    return cells


def _decode_batches(header: list[str]):
    width = len(header)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = workbook_rows(bytes(content))
                except Exception as exc:
                    raise ValueError(f"cannot read workbook {path}: {exc}") from exc
                if not rows or _filled(rows[0]) != _filled(header):
                    raise ValueError(f"workbook {path} does not have the header {header}")
                if any(c for r in rows[1:] for c in r[width:]):
                    raise ValueError(f"workbook {path} has cells to the right of its header {header}")
                data = [(r + [None] * width)[:width] for r in rows[1:]]
                frame = pd.DataFrame(data, columns=[f"c{i}" for i in range(width)], dtype=object)
                frame.insert(0, "arquivo", path)
                yield frame

    return decode


def workbook_header(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> list[str]:
    """Header line of the first workbook of the folder (one file read on
    the driver, to fix the schema before decoding in parallel)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    names = listing.select("path").orderBy("path").limit(1).collect()
    if not names:
        raise ValueError(f"no workbook in {folder}")
    first = spark.read.format("binaryFile").load(names[0]["path"]).select("path", "content").collect()
    try:
        rows = workbook_rows(bytes(first[0]["content"]))
    except Exception as exc:
        raise ValueError(f"cannot read workbook {first[0]['path']}: {exc}") from exc
    return [c or "" for c in rows[0]]


def read_workbooks(
    spark: SparkSession, folder: str, header: list[str] | None = None, glob: str = "*.xlsx"
) -> DataFrame:
    """Every workbook of ``folder``: one row per data line of the first
    sheet, columns named by the header line (text as typed; a cell that is
    absent is NULL, a cell holding empty text is the empty string), plus
    ``arquivo`` with the file path."""
    header = header or workbook_header(spark, folder, glob)
    schema = StructType(
        [StructField("arquivo", StringType())] + [StructField(f"c{i}", StringType()) for i in range(len(header))]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    decoded = files.mapInPandas(_decode_batches(header), schema)
    return decoded.toDF("arquivo", *header)
