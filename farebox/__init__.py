"""farebox: a Spark-native warehouse for taxi trip records.

The library loads monthly trip CSV files into a raw table, stages and
validates the trips, builds an incrementally loaded daily route fact and a
trip-level fact with hashed surrogate keys, and runs data-quality checks on
every layer.  Everything is expressed as DataFrame operations so that
Catalyst plans the work and Spark distributes it.

Layout:

* ``functions``  - column expressions (surrogate keys, dates, typed casts)
* ``sources``    - readers and writers (landed CSV lines, tables, JDBC)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - end-to-end jobs that read a folder of tables
* ``streaming``  - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
