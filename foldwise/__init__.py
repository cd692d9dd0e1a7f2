"""foldwise: tabular feature engineering and second-order boosted trees on Spark.

Operators are DataFrame-to-DataFrame functions or fitted models whose state is a
small table or a few numbers; every pass over rows is a Spark job.
"""

import sys

from pyspark import cloudpickle

# Python code sent to executors (pandas UDFs, per-partition scans) is pickled
# by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
