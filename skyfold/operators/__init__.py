"""DataFrame -> DataFrame operators: cleaning, enrichment, joins, metrics,
profiling and dashboard queries."""
