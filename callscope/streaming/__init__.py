"""Structured Streaming jobs over step records, cells and cell text.

Stateless parts use Spark's streaming operators directly (file source,
``dropDuplicates`` with its state store, file sinks with checkpoints).
Stateful jobs whose results must equal the batch answer however late a
record arrives run as ``foreachBatch`` jobs over keyed state kept as
versioned Parquet tables (``callscope.streaming.state``): each micro-batch
folds its records into mergeable partial aggregates, emits what event-time
progress has closed, and writes every output under its batch id, so a
replayed batch after a failure rewrites rather than repeats its output.
"""
