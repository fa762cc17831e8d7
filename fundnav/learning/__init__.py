"""Models trained on the portfolio's history: forecasting, risk, imputation and anomaly detection."""
