"""Schema-generic DataFrame operators: cleaning, enrichment, checks, profiles."""
