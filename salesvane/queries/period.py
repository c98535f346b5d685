"""Reporting dates for the predefined queries. The analyses take these as parameters."""

from datetime import date

# The reporting period's closing date, and the same date one year earlier.
AS_OF = date(2025, 9, 30)
PRIOR_YEAR_AS_OF = date(2024, 9, 30)

# Year-end snapshot dates for historical customer segmentation.
YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2020, AS_OF.year))

# Customer models are trained on orders before this date and evaluated on the next twelve months.
HOLDOUT_START = date(2024, 10, 1)
