"""Domain constants and key columns for the fund and company extracts."""

from datetime import date
from decimal import Decimal

# Transaction types and fund strategies, as spelled in the source systems.
COMMITMENT = "Commitment"
CALL = "Call"
DISTRIBUTION = "Distribution"
VALUATION = "Valuation"
FUND_STRATEGIES = ["Private Equity", "Venture Capital"]

FUND_TRANSACTION_TYPES = [COMMITMENT, CALL, DISTRIBUTION, VALUATION]
COMPANY_TRANSACTION_TYPES = [VALUATION]
CASHFLOW_TYPES = [CALL, DISTRIBUTION]
NAV_TYPES = [VALUATION, *CASHFLOW_TYPES]

# Name under which funds book their balancing item (plug), which is not a real company.
PLUG_NAME = "Other Assets"

# Label shown in reports for a missing strategy, sector or location.
UNKNOWN = "Unknown"

# Earlier transaction dates are treated as data entry errors.
EARLIEST_DATE = date(1990, 1, 1)

# Two amounts match if they differ by at most half a cent.
TOLERANCE = Decimal("0.005")

# A figure is one reported number. Its restatements differ in transaction_index, which completes the grain.
FUND_FIGURE_KEY = ["fund_name", "transaction_type", "transaction_date"]
COMPANY_FIGURE_KEY = ["fund_name", "company_id", "transaction_type", "transaction_date"]
FUND_GRAIN = [*FUND_FIGURE_KEY, "transaction_index"]
COMPANY_GRAIN = [*COMPANY_FIGURE_KEY, "transaction_index"]

# A holding is one fund's stake in one company.
HOLDING_KEY = ["fund_name", "company_id"]
HOLDING_DATE_KEY = [*HOLDING_KEY, "report_date"]
FUND_DATE_KEY = ["fund_name", "report_date"]
