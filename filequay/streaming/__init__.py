"""Incremental streaming jobs that ingest the data landed since their last run, then stop."""
