"""Jobs over the input tables. Each job function takes (spark, folder) and returns a DataFrame."""
