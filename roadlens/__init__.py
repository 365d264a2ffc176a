"""roadlens: trip telematics analytics on Spark.

Phone sensor samples (accelerometer, gyroscope, GPS) of ride-hailing trips are profiled,
cleaned, reduced to per-trip features or recurrence images, and used to train, tune,
evaluate and apply classifiers that flag dangerous driving. Every job is a DataFrame
plan; Python runs inside tasks only for the per-trip signal filters and image kernels.
"""

__version__ = "0.1.0"
