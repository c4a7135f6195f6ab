"""Domain-agnostic query plan utilities for large and skewed data."""
