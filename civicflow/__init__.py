"""civicflow: a Spark-native loader and analytics library for city service-request feeds.

The library turns delivered CSV files of service requests into a typed, de-duplicated,
quality-checked table, loads new requests idempotently (full, incremental, batched or as a
file stream), keeps a run ledger, and maintains daily and monthly summaries. Every job is a
Spark DataFrame plan; nothing passes row data through the Spark driver.
"""

__version__ = "0.1.0"
