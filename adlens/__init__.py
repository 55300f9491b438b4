"""adlens: campaign analytics on Spark.

Load and clean advertising-campaign tables, derive cost and return metrics,
report performance by channel, month and audience, run significance tests,
score proposed campaigns with transparent rules, and train and evaluate
classifiers -- all as DataFrame and MLlib operations that scale with Spark.
"""

__version__ = "0.1.0"
