"""Structured Streaming jobs over the rating feed, with restartable, exactly-once sinks."""
