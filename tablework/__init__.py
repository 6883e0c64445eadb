"""tablework: shop and music-service data jobs written as Spark DataFrame plans.

Subpackages:

* ``sources``   -- declared table schemas and rules, typed readers, physical layouts.
* ``functions`` -- column helpers: money rounding, surrogate keys, text rules.
* ``operators`` -- DataFrame-to-DataFrame logic: reports, quality checks, change
  feeds, bulk routine processing.
* ``plans``     -- runnable jobs: read the tables under a root folder, run the
  operators, write their outputs and return the result.
* ``streaming`` -- Structured Streaming forms of the change-feed and routine jobs.
"""

__version__ = "0.1.0"
