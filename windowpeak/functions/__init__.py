"""Column expressions shared by the operators: times, codecs, peaks, text."""
