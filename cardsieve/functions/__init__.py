"""Row-level column expressions that behave the same in batch and streaming queries."""
