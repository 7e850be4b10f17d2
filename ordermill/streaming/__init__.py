"""Streaming jobs whose results do not depend on arrival order, batching or restarts.

Rows can arrive days late and must still be counted, so no job uses a watermark. This determines
where state is stored. State that grows only with elapsed time is kept in Spark's state store. State
that grows with the number of orders or customers is kept in bucketed tables on shared storage,
where a bucket is read or rewritten only when an incoming row affects it.
"""
