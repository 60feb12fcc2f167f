"""Receipt analytics and data-quality jobs on Apache Spark.

``sources`` reads and writes data, ``functions`` provides column expressions, ``operators``
provides generic DataFrame transformations, and ``plans`` and ``streaming`` define the jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
