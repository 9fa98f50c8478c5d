"""shoreline: batch data-engineering jobs for a retail shop, written as Spark DataFrame plans.

Subpackages:
  sources    -- reading the landed tables, rebuilt landing files and replayed API pages
  functions  -- column expressions shared by the jobs (money, text cleaning, hashing, UDFs)
  operators  -- reusable table operations: mutations, history, windows, layout, skew, quality
  plans      -- the jobs themselves; each takes (spark, data_dir, **params) and returns a DataFrame
  streaming  -- the continuous sales ingest
"""

import sys

__version__ = "0.1.0"

# Functions that run inside tasks (pandas UDFs, mapInPandas bodies, transports) are
# shipped with the task by value, so executors need not have this package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass
