"""Listing similarity: near-duplicate detection, comparable homes and vector retrieval for questions."""
