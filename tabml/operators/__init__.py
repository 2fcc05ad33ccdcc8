"""DataFrame operators: profiling, cleaning, features, splits, scoring, metrics,
ranking curves and training. Each takes and returns DataFrames."""
