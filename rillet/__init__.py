"""rillet: Spark-native cleaning, ingestion and reporting jobs.

The package is organised by layer:

* ``functions`` – column expressions (text scrubbing, safe number and date
  parsing, calendar attributes).
* ``operators`` – generic DataFrame operators (keep-first deduplication,
  rows at a group minimum, coverage gaps, keyed last-wins upsert, connected
  components, size-checked broadcast).
* ``sources`` – table readers with fixed schemas, payload parsing, the
  observations API data source and the table sinks (atomic replace, logs).
* ``plans`` – the end-to-end jobs built from the layers above.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
