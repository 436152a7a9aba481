"""Extraction of listing files from fetched pages: per-portal extractors, crawl reports and the daily job."""
