"""Lintel: property-listing analytics on Apache Spark, covering scraped-page parsing, pricing and question answering."""

__version__ = "0.1.0"
