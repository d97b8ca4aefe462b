"""countyline: a Spark-native warehouse for daily regional case and death counts.

The package turns a landed daily feed (one row per county and day, as text) into a typed,
date-partitioned lake, a keyed star schema (location and date dimensions plus a daily fact),
and reports per state and day.  Every operator is a ``DataFrame -> DataFrame`` function built
from the DataFrame API so that Catalyst plans it and executors do the work.

Sub-packages:

* ``functions``  column expressions: trimming, strict parsing, calendar parts.
* ``sources``    readers and writers: landed CSV, the partitioned lake, star exports,
                 warehouse tables kept as versioned folders.
* ``operators``  relational building blocks: typing, cleaning, dimensions, fact, merges,
                 reports, audits, revisions, quality checks, approximations and series repair.
* ``plans``      whole jobs composed from operators: ingest, star build, warehouse refresh,
                 and the named jobs that read the landed tables from a folder.
* ``streaming``  Structured Streaming versions of ingest and of the live tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
