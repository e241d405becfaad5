"""DataFrame -> DataFrame operators over postings, tokens, crawls and commits.

Unless a docstring says otherwise they work on batch and streaming input.
"""
