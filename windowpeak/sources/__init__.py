"""Sources and sinks: topics (live or archived), replay landing folders,
windowed text files and stored peak tables."""
