"""Training and scoring: linear and tree models for tabular features, and user-supplied models for sequences."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
