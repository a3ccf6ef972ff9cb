"""Readers and writers of the pipeline's tables, topics and file streams."""
