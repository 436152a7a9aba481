"""Batch jobs for the market chat: routing logged turns, parsing questions, and answering them from the data."""
