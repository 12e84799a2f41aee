"""A stock-market data warehouse on Apache Spark.

``functions``   column expressions: number and date parsing, ratios, formatting
``operators``   general-purpose, skew-resistant DataFrame operators
``sources``     readers and writers: datasets, payloads, feed files, the warehouse, databases
``plans``       business logic, as DataFrame transformations
``jobs``        batch jobs that write data: extract, load, maintain, publish
``streaming``   Structured Streaming versions of the batch jobs
``models``      models fitted on warehouse data
``llm``         optional: text corpus preparation for language model training
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
