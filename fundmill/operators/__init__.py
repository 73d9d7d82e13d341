"""Generic DataFrame operators, independent of the investment data model.

All of them are designed for skewed data, where a single key may hold a large share of the rows.
"""
