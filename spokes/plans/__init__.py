"""Named reports and jobs over the retailer's and the university's tables.

Every public function takes ``(spark, data_dir)`` and keyword parameters and
returns a DataFrame. Where a report can be stated in plain SQL, a constant
``<NAME>_SQL`` beside it holds that statement over the same tables, used by the
test suite as an independent check of the DataFrame plan.
"""
