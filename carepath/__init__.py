"""carepath: clinical cohort, feature and evaluation jobs on Spark DataFrames.

The library turns hospital and intensive-care records (patients, admissions,
ICU stays, coded diagnoses and procedures, labs, drug orders, bedside charting,
infusions and discharge notes) into labelled cohorts, cleaned event tables,
regular time-series grids, feature vectors, token sequences, cross-validated
MLlib models and evaluation reports.

Layout:
  sources/    declared schemas, table readers, validated ingest
  functions/  column expressions (time offsets, code and text normalisation)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs, one per published query, taking (spark, root)
  streaming/  Structured Streaming jobs over arriving event files
"""

__version__ = "0.1.0"
