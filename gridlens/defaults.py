"""Default dates and years for jobs and reports."""

from datetime import date, datetime

# First day of the feed's history. An area with no stored data is loaded from this date.
HISTORY_START = date(2014, 1, 1)

# Headline figures compare the current year with the first year of the history and the year of the price shock.
BASE_YEAR = 2014
PEAK_YEAR = 2022

# Queries over a data folder use a fixed as-of timestamp so that results are reproducible. Jobs that write to a
# store have no such default: they always take their run time as an argument.
AS_OF = datetime(2026, 11, 3, 6, 30)
