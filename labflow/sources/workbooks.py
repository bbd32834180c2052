"""Quote workbooks (.xlsx) decoded in parallel on the executors.

A folder of workbooks is listed with Spark's ``binaryFile`` source, so each
file is one row and files spread over tasks; each task unzips its files and
reads the first sheet's XML with the standard library. Only the first sheet
is read, row one is the header, and columns bind by position to the fixed
quote schema. The zipped file and its table of shared strings must fit in one
task's memory; rows are passed on as they are read.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from labflow import schemas
from labflow.sources.conform import read_quotes

# Functions of this module run inside executor tasks: ship them by value, so
# executors need not have this package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_REF = re.compile(r"([A-Z]+)(\d*)")
# Spreadsheet text escapes a character XML cannot carry as _xHHHH_ (hex).
_XML_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Rows passed on at once.
BATCH_ROWS = 5000


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _number_text(raw: str) -> str:
    """Spreadsheet numbers as text: whole numbers without a trailing '.0'."""
    value = Decimal(raw.strip())
    if value.is_finite() and value == value.to_integral_value():
        return str(int(value))
    return repr(float(value))


def _text_of(element: ElementTree.Element) -> str:
    """Text of a string item: its own text or its runs' text (phonetic hints skipped)."""
    parts = []
    for child in element:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts.extend(sub.text or "" for sub in child if _local(sub.tag) == "t")
    return _XML_ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), "".join(parts))


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = next(el for el in workbook.iter() if _local(el.tag) == "sheet")
    rel_id = next(v for k, v in first.attrib.items() if _local(k) == "id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(el.attrib["Target"] for el in rels.iter()
                  if _local(el.tag) == "Relationship" and el.attrib.get("Id") == rel_id)
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def _elements(archive: zipfile.ZipFile, path: str, name: str) -> Iterator[ElementTree.Element]:
    """The elements called ``name`` of an XML file, each dropped after its use."""
    with archive.open(path) as source:
        parents: list[ElementTree.Element] = []
        for event, element in ElementTree.iterparse(source, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if _local(element.tag) == name:
                yield element
                parents[-1].remove(element)


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    path = "xl/sharedStrings.xml"
    if path not in archive.namelist():
        return []
    return [_text_of(si) for si in _elements(archive, path, "si")]


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as text cells (NULL for blank), header included."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = _shared_strings(archive)
        yield from _sheet_rows(_elements(archive, _first_sheet_path(archive), "row"), strings)


def decode_first_sheet(content: bytes) -> list[list[str | None]]:
    """All ``first_sheet_rows`` at once."""
    return list(first_sheet_rows(content))


def _sheet_rows(elements: Iterator[ElementTree.Element],
                strings: list[str]) -> Iterator[list[str | None]]:
    passed = 0
    for element in elements:
        cells: dict[int, str | None] = {}
        position = 0
        for cell in element:
            if _local(cell.tag) != "c":
                continue
            ref = cell.attrib.get("r")
            position = _column_index(ref) if ref else position
            kind = cell.attrib.get("t", "n")
            value = None
            if kind == "inlineStr":
                inline = next((c for c in cell if _local(c.tag) == "is"), None)
                value = _text_of(inline) if inline is not None else None
            else:
                v = next((c for c in cell if _local(c.tag) == "v"), None)
                raw = v.text if v is not None else None
                if raw is not None:
                    if kind == "s":
                        value = strings[int(raw)]
                    elif kind == "n":
                        value = _number_text(raw)
                    elif kind == "b":
                        value = "TRUE" if raw.strip() == "1" else "FALSE"
                    else:
                        value = raw
            cells[position] = value
            position += 1
        row_number = element.attrib.get("r")
        index = int(row_number) - 1 if row_number else passed
        while passed < index:
            yield []
            passed += 1
        # Formatted cells without a value do not widen a row.
        width = max((i + 1 for i, v in cells.items() if v is not None), default=0)
        yield [cells.get(i) for i in range(width)]
        passed += 1


def _decode_partition(width: int):
    names = [f"c{i}" for i in range(width)]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(content)
                header = next(rows, None)
                if header is None:
                    continue
                sheet_width = len(header)
                while data := list(islice(rows, BATCH_ROWS)):
                    sheet_width = max(sheet_width, *map(len, data))
                    if sheet_width > width:
                        break
                    yield pd.DataFrame([r + [None] * (width - len(r)) for r in data],
                                       columns=names, dtype=object)
                if sheet_width != width:
                    raise ValueError(
                        f"{path}: first sheet has {sheet_width} columns, expected {width}")

    return decode


def read_quote_workbooks(spark: SparkSession, path: str,
                         pattern: str = "*.xlsx") -> DataFrame:
    """Quote sheet lines of every workbook below ``path``, typed by position.

    Blank cells are NULL (never the text 'nan'); whole numbers in text columns
    come back without '.0'; ``number_of_lanes`` is FLOAT, and a value there
    that is not a number fails the job.
    """
    width = len(schemas.QUOTE_COLUMNS)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path)
             .select("path", "content"))
    text_schema = T.StructType([T.StructField(f"c{i}", T.StringType(), True)
                                for i in range(width)])
    decoded = files.mapInPandas(_decode_partition(width), text_schema)
    return read_quotes(decoded)
