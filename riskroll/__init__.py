"""riskroll: entity-level credit-risk feature engineering and scoring on Spark.

The package turns an applicant table and its credit-history tables into one
wide feature row per applicant, prepares model matrices, trains and tunes
MLlib classifiers and evaluates scores, all as DataFrame plans.

Sub-packages
------------
sources    table schemas, CSV and Parquet readers, sinks
functions  column-level expressions (hashing, NaN handling, type selection)
operators  DataFrame -> DataFrame building blocks (roll-ups, joins, profiles,
           encoders, scaling, sampling, metrics)
plans      multi-step plans built from operators (feature build, dense prep)
models     MLlib training, tuning, scoring and importances
streaming  Structured Streaming versions of the roll-ups and of scoring
jobs       ready-to-run jobs taking (spark, data_dir) and reading named tables
"""

__version__ = "0.1.0"
