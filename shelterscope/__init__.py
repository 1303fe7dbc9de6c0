"""shelterscope: Spark jobs for evacuation-scenario analytics and surrogate screening.

The library turns simulator trajectory logs into per-scenario outcome metrics,
derives demand, policy, allocation and distance features, trains surrogate
regressors on Spark, and uses them to shortlist shelter-assignment policies
without simulating each one.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (Arrow-batched model
# fitting and scoring) are shipped by value, so executors need only PySpark,
# NumPy and pandas, not an installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
