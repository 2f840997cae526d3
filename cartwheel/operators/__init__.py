"""DataFrame -> DataFrame building blocks.

cleaning    repeat removal, null drop, view thinning, the whole clean step
sampling    repeatable hash sampling and train/test splits
profiling   counts, null profiles, summary statistics, distinct counts
ranking     top-k with a total order and explicit ranks
running     running totals over an ordered key without a single-partition window
joins       size-checked broadcast of small aggregate tables
partitioning  spreading small inputs of iterative fits over the cluster's cores
baskets     per-session item sets
carts       what became of carted products
category_codes  missing category codes from other events
mining      frequent itemsets and association rules (FP-Growth)
features    index, one-hot, assemble and scale model features
models      ridge and logistic regression fits and predictions
evaluation  regression and classification metrics, ROC
charts      the aggregates behind histograms, box plots and bar charts
"""
