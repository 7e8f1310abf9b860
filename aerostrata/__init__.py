"""Weather and air-quality analytics on Apache Spark, from raw API responses to reports."""
