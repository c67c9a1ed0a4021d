"""listinglake: a Spark-native property-listing lake.

Stored result pages are parsed into bronze listing rows, cleaned into a
date-partitioned silver snapshot table, aggregated into gold market and
rental-yield tables, and fed to a random-forest valuation model that flags
under- and overpriced listings.  Every step is a DataFrame operator, so the
whole flow runs on a Spark cluster and grows with the data.

Layout:

* ``functions``  - Column expressions (price, size, rooms, URL parsing, ...).
* ``sources``    - schemas, table loading, lake reads and writes, the HTML pass.
* ``operators``  - DataFrame -> DataFrame transformations.
* ``plans``      - end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
