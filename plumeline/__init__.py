"""Air-quality analytics on Spark: daily monitor history and live observations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need numpy, pandas and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
