"""Emotion trend analysis and anomaly detection for news comments, built on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models``
classifiers, ``sources`` readers and persisted tables, ``plans`` batch jobs and ``streaming``
streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
