"""The analyses, as functions from DataFrames to DataFrames.

Every function here is lazy: it only builds a plan.  The ``jobs`` module
loads the raw tables, calls these functions and writes or returns results.
"""
