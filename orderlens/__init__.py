"""Order-book analytics on Spark.

The package turns landed order dumps (buy and sell orders for item types at
stations, grouped into solar systems and regions) into typed, duplicate-free
order tables and two-sided summaries, and keeps the region, system and
item-type dimensions that describe those listings.

Layout:

* ``sources``   - readers for dump lines, dump files, seed statements and catalogues
* ``functions`` - column expressions (CSV field splitting, exact number parsing,
  seed-line rendering)
* ``operators`` - DataFrame -> DataFrame building blocks (de-duplication,
  summaries, depth, rankings, price statistics, snapshots, dimensions)
* ``plans``     - end-to-end jobs that read tables from a folder and write results
* ``streaming`` - the same loads as Structured Streaming jobs
"""

__all__ = ["schemas", "session"]
