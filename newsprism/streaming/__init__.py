"""Structured Streaming jobs: windowed mentions, live views, late data and the rolling report."""
