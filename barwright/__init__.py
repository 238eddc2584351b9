"""Barwright: daily market bars, indicators and correlations as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so they are serialized with each task. Executors need NumPy,
# pandas and PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
