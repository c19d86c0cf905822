"""Fleet reports and analytics over job-scheduler catalogs and run history, on Spark.

The package reads the scheduler catalog of many servers (jobs, steps, schedules,
links, categories, operators, proxies, principals) and their run history, and
builds DataFrames from them:

* ``jobscope.sources``   declared table schemas, catalog loading, table sinks
* ``jobscope.functions`` column expressions: clock and date text, code labels,
  schedule descriptions
* ``jobscope.operators`` DataFrame-to-DataFrame building blocks (latest runs,
  counts, branch labels, integrity checks, run statistics, ...)
* ``jobscope.plans``     end-to-end jobs, each a function of (spark, location)
* ``jobscope.streaming`` incremental jobs fed by a history stream
"""

__version__ = "0.1.0"
