"""newsprism: entity and sentiment analytics over news feeds on Apache Spark.

Every stage is a DataFrame transform: nested feed documents are validated and
flattened, encoded as topic messages, decoded, analysed for named entities
and sentence sentiment, grouped into 30-minute event-time windows and rolled
up into a per-country entity report. The same transforms run in batch jobs and
in Structured Streaming queries.
"""

__version__ = "0.1.0"
