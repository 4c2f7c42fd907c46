"""ferry: move tables and change streams between stores on Spark, and prove they arrived intact.

Every operator takes DataFrames plus a small spec and returns a lazy DataFrame. Jobs named
``*_job(spark, base_dir)`` read the tables of one folder of Parquet files and run one whole
report or copy over them.
"""

__version__ = "0.1.0"
