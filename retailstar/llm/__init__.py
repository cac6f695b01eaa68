"""Preparing text corpora for language-model training: filtering, dedup,
decontamination, mixing, tokenization and sharding of document tables.

Functions of this package travel to the executors with their tasks, so a
cluster needs the package on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
