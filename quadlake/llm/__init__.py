"""Text preprocessing for LLM training: filtering, deduplication, scrubbing and tokenization."""
