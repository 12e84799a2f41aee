"""Generic DataFrame operators with no market-specific logic.

All of them handle heavily skewed keys without dropping rows.
"""
