"""Exact nearest-neighbour search that avoids comparing all pairs, and the models built on it."""
