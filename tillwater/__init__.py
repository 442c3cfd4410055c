"""An incremental lakehouse for an online shop, built from PySpark jobs."""
