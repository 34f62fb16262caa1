"""Generic DataFrame operators. They take column names as arguments and contain no ride-specific logic.

All are designed for skewed data, where a single key may account for a large share of the rows.
"""
