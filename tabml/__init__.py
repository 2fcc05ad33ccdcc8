"""tabml: distributed data preparation, training and evaluation for binary classifiers.

Every operator takes and returns Spark DataFrames, so row-level data stays on the
cluster from the scan to the metric tables. Only small fitted state (dictionaries,
fill values, cut points, coefficients) is ever materialised, and even that is kept
as DataFrames where its size grows with the data.

Subpackages:

- ``tabml.sources``   reading tables and raw manifest CSV lines
- ``tabml.functions`` column expressions (missing tests, hashing, titles, scores)
- ``tabml.operators`` DataFrame operators (profiling, cleaning, features, splits,
  metrics, ranking curves, training)
- ``tabml.plans``     end-to-end jobs over the passenger and model-run tables
- ``tabml.streaming`` Structured Streaming versions of the ingest and metric jobs
"""

__version__ = "0.1.0"
