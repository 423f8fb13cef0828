"""Batch jobs that run operators and write the results to a warehouse. All are safe to rerun."""
