"""Data quality checks that detect silent errors across the academic, retail and survey domains."""
