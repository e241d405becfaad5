"""Structured Streaming jobs over the crawl topic and the watched folder."""
