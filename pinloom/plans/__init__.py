"""Ready jobs over a dataset folder, each a function of (spark, folder) returning a DataFrame."""
