"""Utilities for skewed data, where a single key may account for a large share of the rows.

This package is domain-agnostic. Most functions measure their input first and use standard Spark
operations when that is safe. Thresholds are parameters, so the skew-handling path can be tested on
small datasets.
"""
