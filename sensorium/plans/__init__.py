"""Jobs: each reads the tables of a table folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``.  Jobs that store tables write them under a
new folder inside the session's ``spark.checkpoint.dir`` and return what they stored,
read back.
"""
