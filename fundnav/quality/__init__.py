"""Data quality checks and diagnostics that explain their failures."""
