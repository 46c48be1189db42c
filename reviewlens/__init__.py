"""reviewlens: review analytics and business ranking on Apache Spark.

The package cleans business, review, user, check-in and tip records, derives
per-business features from reviews, trains Spark MLlib models (a boosted
meta-model, a TF-IDF sentiment forest, user clusters and two regressions),
ranks the best businesses of a category and reports rating distributions and
trends.  Every operator takes and returns DataFrames; rows stay on the
executors and only bounded results (model parameters, a 1,000-term
vocabulary, one-row globals) ever reach the Spark driver.
"""

__version__ = "0.1.0"
