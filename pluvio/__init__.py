"""pluvio: rain-prediction data preparation and model evaluation on Spark.

Reads daily weather observations and CSV hand-off files, cleans them into a
modelling table, audits missing values, makes reproducible train/test
splits, fits logistic, tree and forest classifiers and reports confusion
counts and F-scores, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
