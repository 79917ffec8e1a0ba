"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns a DataFrame. Jobs that publish a table
write it under the session's checkpoint folder and return the written table.
"""
