"""Structured Streaming jobs: draining topics with saved offsets, landing
records as run snapshots, parsing bars from the stream and keeping monthly
profit current while bars arrive."""
