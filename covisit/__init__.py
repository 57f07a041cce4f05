"""covisit: clickstream recommender jobs expressed as Spark DataFrame plans.

The package turns a tracker's raw JSON event lines and nested web-analytics
sessions into weighted, time-decayed user-item scores, item-to-item cosine
neighbour lists (exact or DIMSUM-sampled), and top-seller rankings.

Layout:
  functions/  column expressions (JSON field extraction, SKU rules, draws)
  sources/    readers and writers (event lines, sessions, ratings, stores)
  operators/  DataFrame -> DataFrame transformations
  plans/      end-to-end jobs and the named report queries
  streaming/  Structured Streaming variants of the daily jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
