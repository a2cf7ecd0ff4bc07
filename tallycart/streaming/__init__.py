"""Reports maintained incrementally with Structured Streaming.

Late data is never dropped, so no job sets a watermark. Simple counters use Spark's state store. The other jobs keep
their state in stored tables, look up only each batch's keys, and append only the deltas.
"""
