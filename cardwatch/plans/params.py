"""Run parameters of the March 2024 review that the jobs use by default."""

import datetime as dt

# Cut-off date of the fraud rules and the run time stamped on the report.
AS_OF = dt.date(2024, 3, 20)
REPORT_TS = dt.datetime(2024, 3, 21, 6, 0, 0)
# Business date staged by the single-day staging job.
STAGE_DATE = dt.date(2024, 3, 5)
# The two snapshots compared by the snapshot diff jobs.
OLD_SNAPSHOT = dt.date(2024, 3, 11)
NEW_SNAPSHOT = dt.date(2024, 3, 21)
# Instant for the point-in-time terminal view.
TERMINALS_AT = dt.datetime(2024, 3, 18, 12, 0, 0)
# The business month replayed by the backfill, and the hour its reports are stamped with.
MONTH_START = dt.date(2024, 3, 1)
MONTH_END = dt.date(2024, 3, 31)
BACKFILL_REPORT_HOUR = 23
# From this day on a card's spending is compared with what it was before.
SPENDING_SINCE = dt.date(2024, 3, 15)
