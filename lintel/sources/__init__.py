"""Readers for input tables and landing files, and writers for tables and exports."""
