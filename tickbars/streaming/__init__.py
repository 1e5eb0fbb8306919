"""Structured Streaming jobs. Each defines its outputs; ``runner`` starts and monitors them."""
