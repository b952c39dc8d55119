"""Research tables derived from the output tables.

Each job that reads an output table has a companion function that accepts the table as a DataFrame,
so it can also run on a stored version instead of rebuilding from the sources.
"""
