"""Text corpus preprocessing for language model training.

Per-document operations are column functions, which can be used in any `select` without column name
collisions. Cross-row operations are DataFrame transformations. Null text is always treated as an
empty string, and texts are processed without truncation, regardless of length.

Nothing else in the library depends on this package.
"""
