"""Model fitting and scoring on top of pyspark.ml (and mllib's SGD trainers)."""
