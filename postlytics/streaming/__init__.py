"""Structured Streaming jobs over broker frames.

Every job reads frames from a stream source (Kafka, or a folder of frame files
standing in for the topic), applies the same row-wise transformations as the
batch jobs, and writes through a sink that survives restarts: Spark's
exactly-once file sink, or a `foreachBatch` writer whose output for a batch id
is written to that batch's own folder and simply rewritten when Spark replays
the batch.
"""
