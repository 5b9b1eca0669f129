"""Operators for preparing language-model training data.

Each module holds one operator: functions from DataFrames to DataFrames plus a
thin query over the tables of a folder.  Nothing outside this package uses it.
"""
