"""Default date parameters for jobs.

Business dates never come from the wall clock, so reruns are deterministic. These defaults apply
when the caller omits a date; scheduled jobs pass their own.
"""

from datetime import UTC, date, datetime

# End of the current reporting period.
REPORTING_TIME = datetime(2025, 12, 31, 8, tzinfo=UTC)
REPORTING_DATE = REPORTING_TIME.date()

# Start of the current reporting period: the cutoff between historical and new data.
PERIOD_START = datetime(2025, 7, 1, tzinfo=UTC)

# Date within the period whose data arrived late, after all other deliveries.
LATE_ARRIVAL_DATE = date(2025, 12, 2)

# Upcoming dates on which old fact rows are due for archival.
SWEEP_DATES = (date(2027, 5, 15), date(2030, 5, 15))

# Quarter-end dates for which ownership has been reported.
QUARTER_ENDS = tuple(
    date(year, *end)
    for year in (2024, 2025)
    for end in ((3, 31), (6, 30), (9, 30), (12, 31))
)
