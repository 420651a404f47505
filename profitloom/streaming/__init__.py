"""Streaming jobs that update tables incrementally as files arrive.

Sources restate old records weeks later, so watermarks cannot be used to drop data. Small state (one
row per ad-day or shop-day) is aggregated in Spark's state store, while orders and charges are stored
in keyed tables. In both cases, deduplication depends on the data (highest `seq`, first export row,
largest total) rather than on arrival order. Results are therefore the same regardless of batch
boundaries, arrival order, duplicate delivery or replay after a restart.
"""
