"""foldline: feature engineering, validation, ranking and evaluation on Spark.

Plain functions from DataFrame to DataFrame, Column helpers and MLlib estimators.
``foldline.plans`` binds them to concrete tables as runnable jobs.
"""

__version__ = "0.1.0"
