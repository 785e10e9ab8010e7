"""Incremental jobs over monthly change files read as a Structured Streaming source."""
