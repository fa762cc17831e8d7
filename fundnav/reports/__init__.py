"""Portfolio reports: NAV, the two ownership methods, reconciliation, exposure and cashflows."""
