"""viewlens: audience analytics for a subscription TV service, built on Spark.

From raw viewing sessions and subscriber profiles the library audits data
quality, cleans and classifies sessions, and produces headline metrics,
trends, channel and demographic breakdowns, subscriber engagement lists and
change-feed maintenance jobs.  Every operator is a DataFrame transformation
made from Spark's built-in expressions, so the same code runs on a laptop or a
cluster.
"""

__version__ = "0.1.0"
