"""Structured Streaming jobs that incrementally update tables from the live feeds.

Tills can go offline and send data days late, and late sales must not be dropped, so there is no watermark.
Without one, a state store would grow unbounded. These jobs keep their state in date-partitioned tables
instead, and each micro-batch reads only the partitions it affects.
"""
