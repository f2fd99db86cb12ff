"""Batch jobs that connect operators to sources, write output and report run metrics."""
