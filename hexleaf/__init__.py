"""Spark jobs for detecting vegetation change in satellite scenes."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers used in tasks ship with the job and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
