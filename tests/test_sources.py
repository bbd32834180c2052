"""Sources: positional schemas, the registry text, workbooks and JDBC scans."""

from __future__ import annotations

import io
import uuid
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from labflow import schemas
from labflow.operators.core import to_core
from labflow.sources.conform import (
    SchemaMismatch, clean_column_names, read_libraries, read_quotes,
)
from labflow.sources import workbooks
from labflow.sources.registry import read_registry_text
from labflow.sources.tables import load_sources, register_views
from labflow.sources.workbooks import decode_first_sheet, read_quote_workbooks
from tests.conftest import data_dir

QUOTE_WIDTH = len(schemas.QUOTE_COLUMNS)


def _quote_frame(spark, width, lanes="1.5", names=None):
    names = names or [f"h{i}" for i in range(width)]
    row = tuple(lanes if i == 12 else f"v{i}" for i in range(width))
    return spark.createDataFrame([row], ", ".join(f"`{n}` string" for n in names))


@pytest.mark.parametrize("width", [44, 46])
def test_quote_sheet_of_wrong_width_fails(spark, width):
    with pytest.raises(SchemaMismatch, match=f"expected 45 columns, found {width}"):
        read_quotes(_quote_frame(spark, width))


def test_quote_sheet_binds_by_position_whatever_the_headers(spark):
    names = [f"other {i}" for i in range(QUOTE_WIDTH)]
    names[33] = names[35] = "QC"  # repeated header
    df = read_quotes(_quote_frame(spark, QUOTE_WIDTH, names=names))
    assert df.columns == schemas.QUOTE_COLUMNS
    row = df.first()
    assert row.customer_id == "v0" and row.number_of_lanes == pytest.approx(1.5)
    assert row.qc == "v33" and row.qc_1 == "v35"


def test_quote_sheet_fails_on_lanes_that_are_not_numbers(spark):
    with pytest.raises(Exception, match="not a number: two"):
        read_quotes(_quote_frame(spark, QUOTE_WIDTH, lanes="two")).collect()


def test_library_columns_take_clean_names_by_position(spark):
    names = schemas.LIBRARY_DATABASE_COLUMNS
    row = tuple([1, 2] + [f"v{i}" for i in range(2, len(names))])
    types = ["long", "long"] + ["string"] * (len(names) - 2)
    df = spark.createDataFrame([row], ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))
    libs = read_libraries(df)
    assert libs.columns == schemas.LIBRARY_COLUMNS
    assert libs.first().spike_in_phix_pct == "v20"


def test_load_sources_reads_all_five(spark, data_root):
    folder = data_dir(data_root, "sf0.001")
    sources = load_sources(spark, folder)
    assert sources.project.schema["date_created"].dataType.simpleString() == "date"
    assert sources.quotes.schema["number_of_lanes"].dataType.simpleString() == "float"
    assert sources.registry.columns == ["project_igf_id"]


# -- registry text ------------------------------------------------------------

def test_registry_is_read_by_header_name(spark, tmp_path):
    path = tmp_path / "known_projects.csv"
    path.write_text("registered_on\tproject_igf_id\towner\n"
                    "01/02/2020\tQT1_rna seq\tA\n"
                    "01/02/2020\t\tB\n"
                    "01/02/2020\tQT1_rna seq\tA\n", encoding="utf-8")
    got = [r[0] for r in read_registry_text(spark, str(path)).collect()]
    assert got == ["QT1_rna seq", None, "QT1_rna seq"]


def test_header_only_registry_gives_no_rows(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("project_igf_id\towner\n", encoding="utf-8")
    assert read_registry_text(spark, str(path)).count() == 0


def test_registry_without_the_column_fails_clearly(spark, tmp_path):
    path = tmp_path / "comma.csv"
    path.write_text("project,owner\nQT1_a,A\n", encoding="utf-8")
    with pytest.raises(SchemaMismatch, match="project_igf_id"):
        read_registry_text(spark, str(path))


# -- workbooks ----------------------------------------------------------------
# A workbook assembled by hand from its XML parts; the cell values are made up
# for the test.

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _workbook(sheet_rows_xml: str, strings: list[str]) -> bytes:
    shared = "".join(strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets>'
                   '<sheet name="First" sheetId="5" r:id="rIdB"/>'
                   '<sheet name="Second" sheetId="1" r:id="rIdA"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rIdA" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rIdB" Target="/xl/worksheets/sheet9.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        z.writestr("xl/worksheets/sheet9.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows_xml}</sheetData>'
                   '</worksheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   '<is><t>ignored</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _header_row() -> str:
    cells = "".join(f'<c r="{_col(i)}1" t="inlineStr"><is><t>'
                    f'{"qc" if n in ("qc", "qc_1") else n}</t></is></c>'
                    for i, n in enumerate(schemas.QUOTE_COLUMNS))
    return f'<row r="1">{cells}</row>'


def _sample_workbook() -> bytes:
    strings = ['<si><t>QT0001</t></si>',
               '<si><r><t>Rich </t></r><r><t>text</t></r><rPh><t>x</t></rPh></si>',
               '<si><t xml:space="preserve"> spaced, "quoted"_x000D_\nline </t></si>']
    row2 = ('<row r="2"><c r="A2"><v>123</v></c><c r="B2" t="s"><v>0</v></c>'
            '<c r="L2" t="s"><v>1</v></c><c r="M2"><v>0.25</v></c>'
            '<c r="AB2" t="s"><v>2</v></c><c r="AS2" t="inlineStr"><is><t>a@b.org</t></is>'
            '</c></row>')
    row4 = '<row r="4"><c r="B4" t="inlineStr"><is><t>QT0002</t></is></c><c r="M4"><v>2</v></c></row>'
    return _workbook(_header_row() + row2 + row4, strings)


def test_decode_first_sheet_cells():
    rows = decode_first_sheet(_sample_workbook())
    assert len(rows) == 4
    assert rows[0][33] == "qc" and rows[0][35] == "qc"
    assert rows[1][0] == "123" and rows[1][1] == "QT0001" and rows[1][11] == "Rich text"
    assert rows[1][12] == "0.25" and rows[1][27] == ' spaced, "quoted"\r\nline '
    assert rows[2] == []
    assert rows[3][1] == "QT0002" and rows[3][12] == "2"


def test_read_quote_workbooks_in_parallel(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"quotes{i}.xlsx").write_bytes(_sample_workbook())
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = read_quote_workbooks(spark, str(tmp_path))
    assert df.columns == schemas.QUOTE_COLUMNS
    rows = df.collect()
    assert len(rows) == 9  # three lines per file, the blank one included
    first = [r for r in rows if r.quote_id == "QT0001"]
    assert len(first) == 3 and first[0].customer_id == "123"
    assert first[0].number_of_lanes == pytest.approx(0.25)
    assert sum(1 for r in rows if all(v is None for v in r)) == 3
    assert not any(v == "nan" for r in rows for v in r)


def test_rows_of_a_workbook_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 2)
    content = _sample_workbook()
    rows = decode_first_sheet(content)
    decode = workbooks._decode_partition(max(map(len, rows)))
    frames = list(decode(iter([pd.DataFrame({"path": ["a"], "content": [content]})])))
    assert [len(f) for f in frames] == [2, 1] and sum(map(len, frames)) == len(rows) - 1


def test_workbook_of_wrong_width_fails(spark, tmp_path):
    narrow = '<row r="1"><c r="A1" t="inlineStr"><is><t>only</t></is></c></row>'
    (tmp_path / "bad.xlsx").write_bytes(_workbook(narrow, []))
    with pytest.raises(Exception, match="expected 45"):
        read_quote_workbooks(spark, str(tmp_path)).collect()


# -- JDBC ---------------------------------------------------------------------

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_clean_column_names_renames_database_headers(spark):
    names = schemas.LIBRARY_DATABASE_COLUMNS
    df = spark.createDataFrame([tuple(range(len(names)))],
                               ", ".join(f"`{n}` int" for n in names))
    cleaned = clean_column_names(df).columns
    changed = [a for a, b in zip(names, cleaned) if a != b]
    assert len(changed) == 16
    assert cleaned[15] == "Library_Volume_ul" and cleaned[20] == "Spike-in_PhiX_PCT"


def test_register_views_exposes_tables_to_sql(spark, data_root):
    folder = data_dir(data_root, "sf0.001")
    core = to_core(load_sources(spark, folder))
    assert register_views(core, prefix="t_") == ["t_project", "t_sample", "t_library",
                                                 "t_quotes", "t_registry"]
    n = spark.sql("SELECT count(*) FROM t_sample s JOIN t_project p ON s.project_id = p.id")
    assert n.first()[0] == core.sample.join(
        core.project, core.sample["project_id"] == core.project["id"]).count()


def _copy_sources(spark, folder, target, replace=None):
    from labflow.sources.tables import SOURCE_TABLES as names
    for name in names.values():
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        if replace and name in replace:
            df = replace[name](df)
        df.write.parquet(str(target / f"{name}.parquet"))


def test_load_core_tables_counts_every_source(spark, data_root, tmp_path):
    from labflow.plans.loading import load_core_tables

    folder = data_dir(data_root, "sf0.001")
    got = {r.table: r.rows for r in load_core_tables(spark, folder).collect()}
    assert got["sample"] == spark.read.parquet(f"{folder}/lims_samples.parquet").count()
    assert set(got) == {"project", "sample", "library", "quotes", "registry"}


def test_load_core_tables_fails_on_a_narrow_source(spark, data_root, tmp_path):
    from labflow.plans.loading import load_core_tables

    _copy_sources(spark, data_dir(data_root, "sf0.001"), tmp_path,
                  {"lims_projects": lambda df: df.drop("main_contact_email")})
    with pytest.raises(SchemaMismatch, match="project: expected 49 columns, found 48"):
        load_core_tables(spark, str(tmp_path))


def test_load_core_tables_fails_on_a_date_that_is_not_a_date(spark, data_root, tmp_path):
    from labflow.plans.loading import load_core_tables

    # A creation time stored as text, one of them made-up junk.
    def as_text(df):
        text = F.date_format("date_created", "yyyy-MM-dd HH:mm:ss")
        junk = F.when(F.col("id") == F.lit(df.first()["id"]), F.lit("junk")).otherwise(text)
        return df.withColumn("date_created", junk)

    _copy_sources(spark, data_dir(data_root, "sf0.001"), tmp_path, {"lims_projects": as_text})
    with pytest.raises(Exception, match="date_created is not a date: junk"):
        load_core_tables(spark, str(tmp_path)).collect()
