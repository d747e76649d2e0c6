"""Jobs composed from the operators: cleaning, scoring, pricing, reports,
lookups, statistics, profiling and the batch pipeline."""
