"""Jobs: pipelines and reports that take a SparkSession and the folder of input tables."""
