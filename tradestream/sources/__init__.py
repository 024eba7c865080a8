"""Data sources: tables, topics and configuration."""
