"""Structured Streaming jobs that keep stored tables current as files land.

Every job reads a table's folder as a file stream (new files are picked up
as they arrive), keeps its progress in a checkpoint under the warehouse, and
writes through ``foreachBatch`` sinks that are safe to replay: a restarted
query re-runs at most its last micro-batch, and re-running a micro-batch
leaves the stored tables as one run would.  No job uses a watermark, so a
late row updates its day however old it is.
"""
