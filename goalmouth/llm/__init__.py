"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and sequence packing.

Operators take DataFrames and select only the columns they need, so extra input columns never cause name collisions.
Each module ends with a `(spark, source)` job that applies its operator to a whole table. Nothing else in
goalmouth depends on this package; see README.md in this directory for usage.
"""
