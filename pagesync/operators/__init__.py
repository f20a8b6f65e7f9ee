"""DataFrame transforms of the sync: explode pages, flatten, check, type, collapse, upsert.

Each operator takes and returns DataFrames and never collects rows to the driver, except
`assign_ids`, which brings back one count per partition (bounded by the partition count).
"""
