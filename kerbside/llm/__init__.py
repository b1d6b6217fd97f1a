"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and tokenization.

The operators take and return DataFrames, and :mod:`kerbside.llm.jobs` runs each on a data directory. This package
depends on the rest of Kerbside, but not vice versa.
"""
