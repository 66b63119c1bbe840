"""tarmac: cleaning, profiling and reconciling airline on-time tables on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions.  ``tarmac.plans`` wires them into jobs that take a SparkSession and
the folder holding the input Parquet tables; ``tarmac.plans.silver`` holds the
raw-to-silver pipeline that most reports build on.
"""

__version__ = "0.1.0"
