"""Generic DataFrame operators with no clinical logic.

Each operator assumes that keys may be heavily skewed and documents how it handles the skew.
"""
