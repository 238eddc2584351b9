"""Batch jobs that combine operators to maintain datasets and tables."""
