"""Batch jobs. Each reads from a :class:`~shelfcast.Database`, applies operators and writes the result.

Every job validates its arguments before writing and is safe to rerun after an interruption.
"""
