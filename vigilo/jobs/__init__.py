"""Ready-to-run jobs over one monitoring database.

Each public function takes ``(spark, root)``: ``root`` is the folder of a
database (one ``<table>.parquet`` per table).  Jobs read the tables they
need, run the operators with the parameters of the scheduled run, write what
the run writes into a fresh run folder under ``spark.checkpoint.dir``, and
return the result rows as a DataFrame.

Constants named ``*_SQL`` beside a job state the same result in plain SQL
over the tables registered as views under their names; the tests run them
on DuckDB and compare.
"""
