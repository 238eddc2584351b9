"""Correlation analysis of ticker returns.

A self-join on date would produce a row for every pair and every day. Instead, each ticker's returns
are packed into one row (``panel``), universes are partitioned into blocks of bounded size, and each
task multiplies two blocks as matrices (``tiles``). Tasks emit only final results.
"""
