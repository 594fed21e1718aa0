"""Data maintenance: versioning, retention, compaction, quarantine, backfill and purging."""
