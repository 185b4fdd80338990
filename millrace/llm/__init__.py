"""Text preprocessing for language model training: filtering, deduplication, archiving and packing.

Nothing else in the library depends on this package. See `documents` for how the package's
operators handle nulls, duplicate rows and extra columns.
"""
