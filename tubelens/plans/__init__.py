"""Composed jobs: extraction, the end-to-end run and incremental merges."""
