"""Reusable DataFrame transformations that stay correct and parallel under heavy key skew."""
