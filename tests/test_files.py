"""Transaction text files and the landing folder, read back through Spark.

File contents are made up for the test.
"""

import datetime as dt
import decimal
import os

from cardwatch.sources.feeds import list_landing, read_transaction_files, rejected_transactions, route_feeds, valid_transactions

HEADER = "id;date;amount;card;type;result;terminal\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_route_and_parse(spark, tmp_dir):
    root = os.path.join(tmp_dir, "landing")
    _write(f"{root}/branch_0001/transactions_01032024.txt", HEADER
           + "00000000001;2024-03-01 10:00:00;1046,40;9912 0000 0000 0001;PAYMENT;SUCCESS;TRM1\n"
           + "00000000002;2024-03-01 11:00:00;12.50;9912 0000 0000 0002;payment;REJECT;TRM2\n"
           + "00000000003;2024-02-30 10:00:00;1,00;9912 0000 0000 0003;PAYMENT;SUCCESS;TRM1\n"
           + "00000000004;2024-03-01 12:00:00;1 200,00;9912 0000 0000 0003;WITHDRAW ;SUCCESS;\n")
    _write(f"{root}/branch_0002/deep/transactions_02032024.txt", HEADER
           + "00000000005;  2024-03-02 09:00:00 ;  7,5 ;9912000000000005;DEPOSIT;SUCCESS;ТРМ\n")
    _write(f"{root}/branch_0001/transactions_03032024.txt", HEADER)
    _write(f"{root}/branch_0001/terminals_x.txt", HEADER)
    _write(f"{root}/branch_0001/readme.md", "notes\n")
    _write(f"{root}/branch_0001/TRANSACTIONS_04032024.TXT", HEADER)
    _write(f"{root}/archive/transactions_29022024.txt.backup", HEADER)
    _write(f"{root}/branch_0001/passport_blacklist_01032024.xlsx", "x")

    routed = {os.path.basename(r["path"]): (r["feed"], r["batch_date"]) for r in route_feeds(list_landing(spark, root)).collect()}
    assert routed == {
        "transactions_01032024.txt": ("transactions", dt.date(2024, 3, 1)),
        "transactions_02032024.txt": ("transactions", dt.date(2024, 3, 2)),
        "transactions_03032024.txt": ("transactions", dt.date(2024, 3, 3)),
        "terminals_x.txt": ("transactions", None),
        "passport_blacklist_01032024.xlsx": ("blacklist", dt.date(2024, 3, 1)),
    }
    raw = read_transaction_files(spark, [p for p in routed_paths(spark, root)])
    valid = {r["trans_id"]: r for r in valid_transactions(raw).collect()}
    assert set(valid) == {"00000000001", "00000000002", "00000000005"}
    assert valid["00000000001"]["amt"] == decimal.Decimal("1046.40")
    assert valid["00000000002"]["amt"] == decimal.Decimal("12.50")
    assert valid["00000000002"]["oper_type"] == "payment"
    assert valid["00000000005"]["amt"] == decimal.Decimal("7.50")
    assert valid["00000000005"]["terminal"] == "ТРМ"
    assert valid["00000000005"]["batch_date"] == dt.date(2024, 3, 2)
    assert valid["00000000001"]["trans_date"] == dt.datetime(2024, 3, 1, 10)
    rejected = {r["trans_id"]: r["reason"] for r in rejected_transactions(raw).collect()}
    assert rejected == {"00000000003": "bad_date", "00000000004": "bad_amount"}


def routed_paths(spark, root):
    r = route_feeds(list_landing(spark, root))
    return [x["path"] for x in r.where(r["feed"] == "transactions").collect()]
