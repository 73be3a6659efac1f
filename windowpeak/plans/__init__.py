"""Plans: the project's jobs composed from operators, sources and sinks, and
the (spark, tables folder) entry points for each query."""
