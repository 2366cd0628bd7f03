"""Reusable DataFrame operators: cleaning, derived columns, summaries, zones, regression."""
