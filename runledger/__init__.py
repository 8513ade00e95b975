"""runledger: auditing data pipelines with Spark.

Three capabilities, all expressed with the DataFrame and Structured Streaming APIs:

* table count audits: exact row counts of many catalog tables at once, recorded as
  timestamped snapshots in a control table, plus analysis of that control-table history;
* run-log analysis: decoding, stripping and keyword search over the output of many task
  runs stored as line tables, whole files or streams, and run outcome classification;
* data readiness: whether tables hold enough rows meeting a condition.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside Spark tasks (pandas UDFs, mapInPandas) are shipped by
# value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
