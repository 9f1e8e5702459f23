"""Excel workbooks (XLSX) decoded on the executors.

Spark has no Excel source, so workbooks are read with the ``binaryFile`` source and
decoded in an Arrow UDF: each task opens its files with ``zipfile`` and
``xml.etree``, finds the first sheet, resolves shared and inline strings, fills
skipped cells with NULL and turns date serials into ISO dates.  A workbook is a zip
archive and cannot be split, so the unit of parallelism is the file.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoder runs in Python workers; ship this module's code with the task so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

# Day zero of Excel date serials for the two workbook date systems.
EPOCH_1900 = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el: ET.Element) -> str:
    """Concatenated text of an ``si`` / ``is`` element (plain or rich-text runs)."""
    return "".join(t.text or "" for t in el.iter(f"{_NS_MAIN}t"))


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    """Path of the first sheet in the archive and whether dates use the 1904 system."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{_NS_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = wb.find(f"{_NS_MAIN}sheets/{_NS_MAIN}sheet")
    rid = sheet.get(f"{_NS_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_NS_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/"), date1904
            return "xl/" + target, date1904
    raise ValueError("workbook has no first sheet")


def _number_text(v: str) -> str:
    """A numeric cell as text: integral values without a trailing '.0'."""
    f = float(v)
    return str(int(f)) if f.is_integer() and abs(f) < 1e15 else repr(f)


def decode_xlsx(data: bytes, width: int, date_columns: Sequence[int] = ()) -> list[list[str | None]]:
    """Rows of the first sheet below the header row, ``width`` cells each, as text.

    Numeric cells in ``date_columns`` are read as date serials and given as ISO dates.
    """
    zf = zipfile.ZipFile(io.BytesIO(data))
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.iter(f"{_NS_MAIN}si")]
    sheet_path, date1904 = _first_sheet(zf)
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    sheet = ET.fromstring(zf.read(sheet_path))
    rows: list[tuple[int, list[str | None]]] = []
    for pos, row in enumerate(sheet.iter(f"{_NS_MAIN}row")):
        rnum = int(row.get("r") or pos + 1)
        cells: list[str | None] = [None] * width
        nxt = 0
        for c in row.iter(f"{_NS_MAIN}c"):
            ref = c.get("r")
            m = _REF.match(ref) if ref else None
            idx = _column_index(m.group(1)) if m else nxt
            nxt = idx + 1
            if idx >= width:
                continue
            kind = c.get("t", "n")
            v = c.find(f"{_NS_MAIN}v")
            if kind == "inlineStr":
                node = c.find(f"{_NS_MAIN}is")
                value = _text_of(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "true" if v.text == "1" else "false"
            elif kind in ("str", "e"):
                value = v.text
            elif idx in date_columns:
                value = (epoch + dt.timedelta(days=int(float(v.text)))).isoformat()
            else:
                value = _number_text(v.text)
            cells[idx] = value
        rows.append((rnum, cells))
    rows.sort(key=lambda r: r[0])
    return [cells for _, cells in rows[1:]]


def sheet_rows(content: Column, width: int, date_columns: Sequence[int] = ()) -> Column:
    """Column expression: rows of a workbook's first sheet as arrays of ``width`` texts.

    NULL where ``content`` is no readable workbook; an empty array where the sheet has a header only.
    """

    def rows(data: bytes) -> list[list[str | None]] | None:
        try:
            return decode_xlsx(data, width, date_columns)
        except (zipfile.BadZipFile, ET.ParseError, EOFError, KeyError, IndexError, ValueError, AttributeError, zlib.error):
            return None

    @F.arrow_udf("array<array<string>>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([rows(x.as_py() or b"") for x in batch], pa.list_(pa.list_(pa.string())))

    return decode(content)


def workbook_files(spark: SparkSession, paths: str | Sequence[str], name_glob: str | None = None) -> DataFrame:
    """``source_file`` and ``content`` of files, or of all files in folders that match ``name_glob``."""
    reader = spark.read.format("binaryFile")
    if name_glob:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
    files = reader.load(paths if isinstance(paths, str) else list(paths))
    return files.select(F.col("path").alias("source_file"), "content")


def decoded_workbooks(files: DataFrame, width: int, date_columns: Sequence[int] = ()) -> DataFrame:
    """Rows of workbooks as ``source_file, row_num, c0 .. c{width-1}`` (all text).

    A file that cannot be read gives no row and stops no other; ``unreadable_workbooks`` names it.
    """
    rows = files.select("source_file", F.posexplode(sheet_rows(F.col("content"), width, date_columns)))
    return rows.select(
        "source_file", (F.col("pos") + 1).alias("row_num"), *[F.col("col")[i].alias(f"c{i}") for i in range(width)]
    )


def unreadable_workbooks(files: DataFrame) -> DataFrame:
    """``source_file`` of the files that are no readable workbooks."""
    return files.where(sheet_rows(F.col("content"), 1).isNull()).select("source_file")


def decode_workbooks(
    spark: SparkSession,
    paths: str | Sequence[str],
    width: int,
    date_columns: Sequence[int] = (),
    name_glob: str | None = None,
) -> DataFrame:
    """Decode workbook files into rows; with ``name_glob`` folders are searched at any depth."""
    return decoded_workbooks(workbook_files(spark, paths, name_glob), width, date_columns)


def read_terminal_workbooks(
    spark: SparkSession, paths: str | Sequence[str], name_glob: str | None = "terminals_*.xlsx"
) -> DataFrame:
    """Terminal snapshot workbooks as feed rows: ``source_file`` and four text columns."""
    return decode_workbooks(spark, paths, 4, name_glob=name_glob).select(
        "source_file",
        F.col("c0").alias("terminal_id"),
        F.col("c1").alias("terminal_type"),
        F.col("c2").alias("terminal_city"),
        F.col("c3").alias("terminal_address"),
    )


def read_blacklist_workbooks(
    spark: SparkSession, paths: str | Sequence[str], name_glob: str | None = "passport_blacklist_*.xlsx"
) -> DataFrame:
    """Passport blacklist workbooks as feed rows: ``source_file, entry_dt, passport_num``."""
    return decode_workbooks(spark, paths, 2, date_columns=(0,), name_glob=name_glob).select(
        "source_file",
        F.try_to_date(F.col("c0")).alias("entry_dt"),
        F.col("c1").alias("passport_num"),
    )
