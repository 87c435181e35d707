"""Property-listing analytics on Spark: price models, recommenders, segments and coverage."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used in tasks are serialised with the task.
# Executors then need NumPy and PyArrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
