"""riskforge: customer credit-risk scoring on Spark.

Turns a raw transaction feed into per-customer behaviour features, derives a
proxy default label by clustering recency, frequency and spend, encodes and
selects features by weight of evidence and information value, tunes logistic
regression and random forest classifiers, and scores customers in batch or as
a stream.  Every stage is a DataFrame, MLlib or Structured Streaming job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
