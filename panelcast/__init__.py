"""panelcast: monthly panel forecasting of zero-heavy, long-tailed amounts on Spark.

The package turns a fact table of credit contracts into gap-free monthly series,
derives seasonal, lag and rolling features, profiles and splits the result, fits
encoders and Tweedie or linear models, calibrates their predictions and audits
the errors. Every step is a DataFrame operator or a ``pyspark.ml`` stage, so the
work runs on the executors and only model parameters and small summaries reach
the driver.
"""

__version__ = "0.1.0"
