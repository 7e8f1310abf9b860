"""Structured Streaming jobs that update tables incrementally as files arrive.

Responses can arrive days late and must still be processed, which rules out watermarks. Without a
watermark Spark never evicts state, so the state store holds only fixed-size state per city.
Unbounded state is kept in hour-partitioned tables, and a batch reads only the affected partitions.
"""
