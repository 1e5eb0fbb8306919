"""Price bars, data-quality profiles and stream monitors for market trades, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialised with their
# tasks, and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
