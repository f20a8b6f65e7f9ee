"""pagesync: land paginated JSON API responses and sync them into typed tables with Spark.

Modules:
    spec         entity specs (fields, checks, keys) and table schemas
    functions    column expressions (JSON reads, checked casts, tokens, audit)
    sources      table I/O: raw log landing, targets, fetching pages
    operators    DataFrame transforms: explode, flatten, check, type, collapse, upsert, tokens
    plans        whole jobs (sync, rebuild, replay) and reports over the raw log and targets
    streaming    Structured Streaming versions of landing, token ingestion and sync
"""

__version__ = "0.1.0"
