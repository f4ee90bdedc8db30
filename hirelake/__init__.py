"""A job-market warehouse on Spark: from raw posting feeds to dashboards and a salary model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that Python helpers are serialized with the tasks that use them and the
# package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
