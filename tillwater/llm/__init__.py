"""Text preprocessing operators for LLM training. No other package imports them."""
