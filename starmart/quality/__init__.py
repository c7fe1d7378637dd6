"""Data quality checks for each load stage, reporting data that would be dropped, changed, duplicated or missed."""
