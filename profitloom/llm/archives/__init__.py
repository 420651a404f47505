"""Convert legacy ARC crawl archives to WARC."""
