"""Land-title planning on Spark: the parcels each well intersects, the title work they need and its cost."""

import sys

from pyspark import cloudpickle

from acreline.session import build_session
from acreline.settings import DEFAULTS, Settings
from acreline.sources.tables import Tables

__version__ = "0.3.0"
__all__ = ["DEFAULTS", "Settings", "Tables", "build_session"]

# Pickle task functions by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
