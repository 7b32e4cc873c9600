"""anchorwise: point-in-time features and grouped model evaluation on Spark.

The library turns per-entity event histories (wearable readings, pedometer
records, self-reports, daily summaries) into one leakage-safe feature row per
anchor event (a bedtime), validates classifiers on held-out entities and
reports ranking, calibration, lift and logistic-inference tables.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; fitted steps aggregate over the cluster and only small matrices
reach the Spark driver.
"""

__version__ = "0.1.0"
