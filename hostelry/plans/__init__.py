"""Runnable jobs: each takes a SparkSession and the folder holding the hotel tables and
returns a DataFrame. Jobs that write put their output under a fresh folder in the shared
folder named by ``spark.checkpoint.dir``."""
