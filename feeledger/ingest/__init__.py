"""Ingest export files into published tables: validation, staging and the two import pipelines."""
