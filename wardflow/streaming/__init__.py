"""Structured Streaming jobs: bronze landing, silver cleaning, stream-driven
gold runs and per-bed stay state."""
