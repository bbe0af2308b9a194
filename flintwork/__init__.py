"""flintwork: analytics jobs on Spark DataFrames.

Raw delimited, JSON and text inputs are parsed, cleaned, joined and reconciled;
vectors and matrices are handled as distributed array columns and cell tables;
text is turned into features, and models are fitted and evaluated with
``pyspark.ml``. Every public function takes and returns DataFrames (or Columns)
and leaves execution to Spark.
"""

__version__ = "0.1.0"
