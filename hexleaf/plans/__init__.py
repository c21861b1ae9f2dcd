"""Predefined queries. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Queries that write tables create a scratch lake in the cluster's shared directory. To use a persistent lake,
call the underlying functions in `hexleaf.jobs` and `hexleaf.streaming` directly, or use the command line.
"""

import inspect

from pyspark.sql import DataFrame

from hexleaf.plans import (
    catalog,
    history,
    learning,
    loading,
    quality,
    rasters,
    series,
    spatial,
    warehouse,
)

_MODULES = (
    catalog,
    history,
    learning,
    loading,
    quality,
    rasters,
    series,
    spatial,
    warehouse,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in function.__annotations__
    and function.__annotations__["return"] is DataFrame
}
