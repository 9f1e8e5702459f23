"""Landed files of every form, loaded once.  All content is made up."""

import datetime as dt
from decimal import Decimal

from cardwatch.plans.intake import Intake
from tests.test_workbooks import cell_inline, make_xlsx

HEADER = "a;b;c;d;e;f;g\n"


def _files(spark, tmp_dir):
    def workbook(*rows):
        path = tmp_dir + "/book.xlsx"
        make_xlsx(path, "".join(f'<row r="{i}">{cells}</row>' for i, cells in enumerate(("", *rows), 1)))
        with open(path, "rb") as file:
            return file.read()

    terminals = workbook(cell_inline("A2", "t1") + cell_inline("C2", "Omsk"), "", cell_inline("B4", "ATM"))
    blacklist = workbook('<c r="A2"><v>45352</v></c>' + cell_inline("B2", "P1"), cell_inline("B3", "P2"))
    lines = "1;2024-04-01 10:00:00;5,50;c;P;S;t\n\n1;2024-04-01 10:00:00;5,50;c;P;S;t\n2;n/a;1;c;P;S;t\n3;2024-03-30 10:00:00\n"
    files = {
        "in/transactions_01042024.txt": (HEADER + lines).encode(),
        "in/transactions_final.txt": (HEADER + "9;2024-04-02 00:00:00;1;c;P;S;t").encode(),
        "in/transactions_02042024.txt": HEADER.encode(),
        "in/transactions_03042024.txt": b"",
        "in/transactions_04042024.txt": b"\xff\xfe;;;;;;\n",
        "in/terminals_01042024.xlsx": terminals,
        "in/terminals_02042024.xlsx": terminals[:200],
        "in/passport_blacklist_01042024.xlsx": blacklist,
        "in/readme.md": b"x",
    }
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")


def test_every_file_is_loaded_once_and_damaged_ones_are_set_aside(spark, tmp_dir):
    files, intake = _files(spark, tmp_dir), Intake(spark, tmp_dir + "/tables")
    report = {r["path"][3:]: tuple(r)[1:9] for r in intake.run(files).collect()}
    day, nothing = dt.date, (None,) * 5
    assert report == {
        "transactions_01042024.txt": ("transactions", day(2024, 4, 1), "loaded", 2, 2, Decimal("11.00"), day(2024, 4, 1), day(2024, 4, 1)),
        "transactions_final.txt": ("transactions", None, "loaded", 1, 0, Decimal("1.00"), day(2024, 4, 2), day(2024, 4, 2)),
        "transactions_02042024.txt": ("transactions", day(2024, 4, 2), "loaded", 0, 0, None, None, None),
        "transactions_03042024.txt": ("transactions", day(2024, 4, 3), "unreadable", *nothing),
        "transactions_04042024.txt": ("transactions", day(2024, 4, 4), "unreadable", *nothing),
        "terminals_01042024.xlsx": ("terminals", day(2024, 4, 1), "loaded", 2, 0, None, None, None),
        "terminals_02042024.xlsx": ("terminals", day(2024, 4, 2), "unreadable", *nothing),
        "passport_blacklist_01042024.xlsx": ("blacklist", day(2024, 4, 1), "loaded", 2, 0, None, day(2024, 3, 1), day(2024, 3, 1)),
    }
    again = intake.run(files).collect()
    assert {r["status"] for r in again} == {"unreadable"} and len(again) == 3
    assert [intake.read(t).count() for t in ("transactions", "terminals", "blacklist", "rejected", "archive")] == [3, 2, 2, 2, 5]
    assert {r["reason"] for r in intake.read("rejected").collect()} == {"bad_date", "bad_amount"}
    assert "archive/in/transactions_final.txt.backup" in {r["path"] for r in intake.read("archive").collect()}
