"""Text corpus preparation for LLM training: filtering, deduplication, mixing, archiving and search."""
