"""Readers and writers for logs, shard files, result files and stored tables."""
