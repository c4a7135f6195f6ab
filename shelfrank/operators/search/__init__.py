"""Similarity search between two vector tables, by dot product or cosine similarity.

Both tables must have ``id`` and ``features`` columns and no zero vectors. Candidate pairs are scored in a small
matrix within each task, so only matching pairs become Spark rows.
"""
