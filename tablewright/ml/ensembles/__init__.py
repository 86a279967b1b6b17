"""Regression trees, forests and boosting, trained for all cross-validation folds at once."""
