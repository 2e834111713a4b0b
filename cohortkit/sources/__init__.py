"""Readers and writers: delimited text, SVMLight lines, artifacts and predictions."""
