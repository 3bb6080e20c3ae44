"""Structured Streaming jobs: live counts, top lists, totals, early firing, archiving and loading."""
