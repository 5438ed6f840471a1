"""End-to-end jobs: daily sync, backfill, replay and their reports."""
