"""Readers and writers for datasets, payloads, feed files, the warehouse and relational databases."""
