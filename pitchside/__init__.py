"""pitchside: head-to-head results analytics on Spark.

Elo ratings, yearly ranks, rolling form, training tables, an MLlib outcome
model, forecaster evaluation, knockout-bracket odds and result-feed merging,
all as DataFrame jobs that run across many independent pools at once.
"""

import sys

from pyspark import cloudpickle

from pitchside.session import build_session, scratch_dir

# Functions that run on executors travel with their code, so that workers need not be able
# to import this package: Spark may have been started from any folder.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "scratch_dir"]
