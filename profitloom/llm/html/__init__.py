"""Main-text extraction using wrappers (page templates) inferred from each host's pages."""
