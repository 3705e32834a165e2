"""PySpark ingestion, transaction processing and reporting for student records, retail sales and employee surveys."""

__version__ = "0.1.0"
