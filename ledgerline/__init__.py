"""ledgerline: business reporting, workbook ETL and price-return analytics on Spark.

Every job is a plain function over DataFrames. Table-level functions take and
return DataFrames; job-level functions with the query's name take
``(spark, base_dir)``, read the Parquet tables found in ``base_dir`` and return
the result DataFrame (writing their output tables where the job says so).
"""

__version__ = "0.1.0"
