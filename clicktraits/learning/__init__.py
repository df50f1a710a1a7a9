"""Data-parallel training. Spark shards and shuffles the data; NumPy runs the computation on one shard at a time."""

from pyspark import cloudpickle

import clicktraits

# Pickle by value so tasks ship the few definitions they use, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(clicktraits)
