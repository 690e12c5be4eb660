"""Spark pipelines for payments and exchange rates: daily ingestion, a turnover mart and analytics."""

import sys

from pyspark import cloudpickle

# Pickle library functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
