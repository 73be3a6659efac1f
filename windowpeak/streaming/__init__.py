"""Structured Streaming jobs: the archive replay with exact late-data rules,
its chained and count-pane variants, and the topic job as a running stream."""
