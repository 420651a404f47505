"""Ingestion of API pages and spreadsheet exports."""
