"""Batch analyses over the raw feeds, each a function of (spark, feed folder)."""
