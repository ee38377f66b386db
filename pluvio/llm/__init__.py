"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator and its job over the stored tables: URL rules,
exact and near de-duplication, repeated passages, quality outliers, secrets,
main text of web pages, tokenisation, source mixing and training order.

Functions that run in Python workers are shipped with the job.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
