"""Structured Streaming jobs: validated ingest, keyed upserts and incremental refresh.

Every job reads its sources as file streams with a fixed schema, keeps its
progress in a checkpoint folder, and writes each micro-batch's output under a
folder named by the batch id with overwrite, so a batch replayed after a
failure rewrites the same files instead of adding copies.
"""
