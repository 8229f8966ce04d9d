"""spendcast: customer-value analytics on purchase logs, built on Spark.

The library cleans purchase logs, reports first purchases, cohorts and
monthly revenue, builds recency / frequency / monetary (RFM) features
against a time-based holdout, tunes boosted-tree models for near-term
spend and purchase probability, and turns their scores into customer
lists and what-if answers.

Layout:

* ``sources``    readers for typed purchase tables and raw text logs
* ``functions``  column expressions (money, dates, display text)
* ``operators``  DataFrame -> DataFrame building blocks
* ``modeling``   boosted trees: growing, folds, search, importance, scoring
* ``plans``      jobs over a data folder: queries, writers, the full run
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``llm``        preparation of text corpora, independent of the rest
"""

__version__ = "0.6.0"
