"""Operators that turn crawled text into training data for language models."""
