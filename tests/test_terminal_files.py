"""Terminal workbooks that are empty, missing, damaged or late.  All terminals are made up."""

import datetime as dt
import os
from cardwatch.streaming.stateful import TerminalHistoryStream
from tests.test_workbooks import cell_inline, make_xlsx


def _workbook(folder, day, terminals, name="terminals", clock=None):
    """A snapshot file with an id and a city per terminal."""
    rows = [("terminal_id", "terminal_city"), *terminals]
    sheet = "".join(
        f'<row r="{i}">' + (cell_inline(f"A{i}", t) if t else "") + cell_inline(f"C{i}", city) + "</row>"
        for i, (t, city) in enumerate(rows, 1)
    )
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}_{day:02d}042024.xlsx")
    make_xlsx(path, sheet)
    if clock:
        os.utime(path, (clock, clock))
    return path


def test_a_late_file_for_a_finished_date_is_reported(spark, tmp_dir):
    folder, clock = tmp_dir + "/landing", 1_700_000_000
    stream = TerminalHistoryStream(spark, tmp_dir + "/history", tmp_dir + "/work")

    def run():
        query = stream.start(folder, tmp_dir + "/checkpoint", max_files=1)
        query.awaitTermination()
        assert query.exception() is None

    _workbook(folder, 1, [("a", "Omsk")], clock=clock)
    _workbook(folder, 2, [("b", "Omsk")], clock=clock + 1)
    run()
    assert [tuple(r) for r in stream.report().collect()] == [(dt.date(2024, 4, 1), "applied")]
    _workbook(folder + "/resend", 1, [("c", "Omsk")], clock=clock + 2)
    run()
    stream.drain()
    assert sorted(tuple(r) for r in stream.report().collect()) == [
        (dt.date(2024, 4, 1), "applied"), (dt.date(2024, 4, 1), "late_file"), (dt.date(2024, 4, 2), "applied")]
    assert {r["terminal_id"] for r in stream.history().where("deleted_flg = 0").collect()} == {"b"}
