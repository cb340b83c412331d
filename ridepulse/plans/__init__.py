"""Ready-made queries over a warehouse folder: each takes a SparkSession, the
folder holding the tables and its parameters, and returns a DataFrame."""
