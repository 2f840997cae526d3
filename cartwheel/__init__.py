"""cartwheel: e-commerce event analytics on Spark.

Cleans raw view/cart/purchase event logs, profiles them, builds model features,
trains and evaluates a price regression and a purchase classifier, mines
frequent itemsets and association rules from session baskets, and computes the
tables behind the usual charts. Every operator is a plain function over
DataFrames, so it runs unchanged from a laptop to a large cluster.

Layout:
  functions/  column expressions (parsing, hashing, labels)
  sources/    reading and writing event tables and result files
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs and report queries of the form (spark, data_dir)
  streaming/  incremental cleaning of an append-only raw log
"""

__version__ = "0.1.0"
