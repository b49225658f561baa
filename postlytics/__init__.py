"""postlytics: ingest, flatten and report on social-media posts with Spark.

Raw posts arrive as JSON messages (from a broker topic, JSON-lines dump files or
older ';'-delimited staging files). The library decodes and validates them,
flattens them into one `posts` relation and computes reports over it: posts per
hour, text length per location, the most active users, word frequencies and more.
Batch jobs and Structured Streaming jobs share the same DataFrame transformations.
"""

__version__ = "0.1.0"
