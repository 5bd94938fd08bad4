"""martkit: reporting tables for customer health, product sentiment, finance and engineering.

The library turns raw extracts landed by a sync loader (CRM accounts, product feedback,
sign-in sessions, issue-tracker tickets and financial spreadsheet lines) into staged
tables and reporting marts.  Everything is expressed with the Spark DataFrame API and
built-in functions so that Catalyst can prune, push down and plan the work for a
cluster.

Layout:

* ``martkit.sources``   -- declared source schemas, reading and table storage
* ``martkit.functions`` -- column-level helpers (scalars, exact rounding, scores, text)
* ``martkit.operators`` -- reusable DataFrame operators (cleaning, metrics, joins,
  windows, version selection, hierarchies, sketches)
* ``martkit.plans``     -- the staging jobs, summaries, marts, checks and reports
* ``martkit.streaming`` -- Structured Streaming variants of the loaders and summaries
* ``martkit.jobs``      -- entry points taking ``(spark, source_dir)``
"""

from martkit.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
