"""Training data preparation for language models: filtering, deduplication, mixing and tokenization.

Operators take DataFrames with the columns listed in their docstrings and ignore all others. Nothing else in the
library depends on this package.
"""
