"""Analyses of numeric tables: profiling, cleaning, regression, classification and clustering."""
