"""Structured Streaming jobs.

No job uses a watermark: reports can arrive weeks late and some are dated years in the future, so a
future-dated report would advance the watermark and cause late reports to be dropped. Small aggregates
are kept in Spark's state store. Unbounded state is persisted in tables instead, partitioned so that
each micro-batch reads only the dates or buckets it needs.
"""
