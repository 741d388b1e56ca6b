"""Move-quality analytics for large chess archives, on Apache Spark.

PGN archives are ingested into a *silver* table (one scored row per move), from which a *gold* table (labelled
features) is derived. Both feed error reports and models.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
