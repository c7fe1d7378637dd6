"""Analytical reports for the star schema. Monetary amounts are summed in whole cents, so totals are exact."""
