"""creditlens: consumer-credit and retail-behaviour analytics on Apache Spark.

Batch analyses, file/catalog/database ingest, message-stream counters and
dashboard reshaping over four entities (users, purchases, loans, page clicks),
all expressed as DataFrame / Spark SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
