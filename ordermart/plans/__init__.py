"""Prebuilt jobs. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Jobs compose the library's components into end-to-end pipelines and write any data to a new
directory under `spark.checkpoint.dir`. To use your own storage locations, call the components directly.
"""
