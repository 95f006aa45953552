"""Equipment-failure analytics on PySpark: data ingestion, reports, failure models and search over manuals."""
