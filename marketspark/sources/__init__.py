"""Table definitions and utilities for reading, streaming and publishing tables."""
