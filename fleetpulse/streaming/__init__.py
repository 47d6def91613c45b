"""Structured Streaming jobs: clean trips and their reports kept current on
arriving trip files, the drop-off feed landed as events, and trailing
leaders kept current on the feed."""
