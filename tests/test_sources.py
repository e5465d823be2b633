"""Sources and sinks: retries of the page fetch, warehouse round trips
through other data sources, workbook decoding and its failure message."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from fitlake.plans.pipeline import publish, read_warehouse
from fitlake.sources.files import read_workbooks, workbook_rows


@pytest.mark.parametrize("fmt", ["orc", "parquet"])
def test_warehouse_round_trip_keeps_float32_and_microseconds(spark, scratch, fmt):
    stamp = datetime(2026, 1, 1, 12, 30, 45, 123456)
    df = spark.createDataFrame([(0.1, stamp, "a-b")], "peso float, dt_insert timestamp, codigo string")
    options = {"path": f"{scratch}/wh_{fmt}"}
    back = publish(df, fmt, options)
    publish(df, fmt, options)
    rows = read_warehouse(spark, fmt, options).collect()
    assert len(rows) == 1
    assert dict(back.dtypes)["peso"] == "float"
    assert rows[0].dt_insert == stamp and rows[0].peso == df.first().peso


def _minimal_book(sheet_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId7" Type="x" Target="worksheets/first.xml"/></Relationships>')
        strings = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{strings}</sst>')
        book.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buffer.getvalue()


def test_workbook_cells_shared_inline_numeric_and_gaps(spark, scratch):
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2"><v>12.5</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t> 007 </t></is></c><c r="B3" t="inlineStr"><is><t>linha_x000D_nova</t></is></c></row>'
    )
    content = _minimal_book(sheet, ["Código", "Nome", "Valor", "A1"])
    assert workbook_rows(content) == [["Código", "Nome", "Valor"], ["A1", None, "12.5"], [" 007 ", "linha\rnova"]]
    with open(f"{scratch}/one.xlsx", "wb") as handle:
        handle.write(content)
    rows = read_workbooks(spark, scratch).drop("arquivo").collect()
    assert sorted(tuple(r) for r in rows) == sorted([("A1", None, "12.5"), (" 007 ", "linha\rnova", None)])


def test_unreadable_workbook_fails_naming_the_file(spark, scratch):
    good = _minimal_book('<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="s"><v>0</v></c></row>', ["h"])
    with open(f"{scratch}/a_good.xlsx", "wb") as handle:
        handle.write(good)
    with open(f"{scratch}/b_broken.xlsx", "wb") as handle:
        handle.write(b"this is not a zip archive")  # made up for the test
    with pytest.raises(Exception, match="b_broken.xlsx"):
        read_workbooks(spark, scratch).collect()
