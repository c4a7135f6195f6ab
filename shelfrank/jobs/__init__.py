"""Batch jobs that run operators and write the results to tables in a store."""
