"""spokes: sales reporting and warehouse maintenance for a bicycle retailer, on Spark.

The package is organised by role:

* ``sources``   -- schema-checked table reads and versioned snapshot writes
* ``functions`` -- reusable column expressions (text keys, dates, money)
* ``operators`` -- general DataFrame operators (top-k, intervals, running
  cutoffs, surrogate keys, slowly changing dimensions, allocation, order
  maintenance, key audits)
* ``plans``     -- the named reports and jobs, bound to the retailer's tables
* ``streaming`` -- Structured Streaming jobs

Every plan function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame.
"""

__version__ = "0.1.0"
