"""Readers for the stored tables, the crawl topic and the watched folder."""
