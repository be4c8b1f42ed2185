"""lakeward: governed taxi-trip lake and zone master data, as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading and writing tables and reports (Parquet, CSV, JSON lines, JDBC).
* ``functions`` - column expressions: text normalisation, similarity, hashing, time arithmetic.
* ``operators`` - schema-generic ``DataFrame -> DataFrame`` operators (quality rules, enrichment,
  matching, type 2 dimensions, audit ledgers, reports).
* ``plans``     - the taxi preset: the named queries and end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the trip and zone-feed jobs.
"""

from lakeward.context import RunContext

__all__ = ["RunContext"]
