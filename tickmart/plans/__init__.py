"""Business logic as DataFrame transformations. Nothing in this package modifies a table."""
