"""Ingestion, vocabulary analysis and classification of songs and poems."""
