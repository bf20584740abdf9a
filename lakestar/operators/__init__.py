"""Domain-neutral DataFrame operators used by the pipeline jobs."""
