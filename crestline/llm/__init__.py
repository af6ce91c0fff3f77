"""Text corpus preparation for language model training.

Per-document operators add columns to their input without a shuffle, replacing any input column of
the same name. Cross-document operators return new rows keyed by id and ignore all other input
columns.

Nothing else in the library depends on this package.
"""
