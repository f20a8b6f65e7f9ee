"""Structured Streaming jobs: landing, token ingestion, incremental sync and live reports.

Every job reads its source as a file stream, keeps a checkpoint, and writes each
micro-batch to a folder named by its batch id. A batch whose folder is already complete
is skipped, so a batch replayed after a failure adds nothing twice.
"""
