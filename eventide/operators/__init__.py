"""Reusable relational operators: ingest, sliding-window counts, top-N and event patterns."""
