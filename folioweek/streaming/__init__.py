"""Structured Streaming jobs that keep the quote, bar, return and positions tables current."""
