"""Property-sale analytics on Spark: ingest, normalise, roll up, report.

The package's functions run inside Python workers too (the archive walker
and the streaming state functions). It is registered for pickling by value,
so workers need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
