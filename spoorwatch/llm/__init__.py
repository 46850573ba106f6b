"""Prepare text corpora for language model training: extract, filter, deduplicate, mix, encode."""

from pyspark import cloudpickle

import spoorwatch

# Pickle the library by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(spoorwatch)
