"""Text corpus preprocessing for LLM training. Nothing else in Podium imports this package."""
