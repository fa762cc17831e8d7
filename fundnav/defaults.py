"""Default reporting dates, used by jobs unless the caller overrides them."""

from datetime import date

# Extraction date of the current snapshots.
SNAPSHOT_DATE = date(2025, 3, 31)

# Latest quarter end for which every fund's report is due.
STATEMENT_DATE = date(2024, 12, 31)

# Start date of the regular month-end and quarter-end series.
SERIES_START = date(2015, 1, 1)

# Cutoff date up to which incremental deliveries are expected.
DELIVERY_DATE = date(2026, 6, 30)

# Historical dates whose published figures must stay reproducible.
AUDIT_DATES = (
    date(2023, 3, 31),
    date(2023, 12, 31),
    date(2024, 3, 31),
    date(2024, 9, 30),
)

# Dates of the scheduled data quality runs to backfill.
QUALITY_RUN_DATES = (date(2024, 3, 31), date(2024, 6, 30))

# Training cutoffs and holdout period, so that models are evaluated on out-of-sample data.
FORECAST_FIT_DATE = date(2023, 12, 31)
HOLDOUT_START = date(2023, 1, 1)
HOLDOUT_END = date(2023, 12, 31)
