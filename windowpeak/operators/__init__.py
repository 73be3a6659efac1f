"""DataFrame -> DataFrame operators: decoding, peaks, lateness, panes, offsets."""
