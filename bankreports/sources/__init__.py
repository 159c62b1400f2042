"""Readers of the source tables and the directory tables the jobs publish to."""

from bankreports.sources.files import read_source, read_sources, source_path
from bankreports.sources.jdbc import range_predicates, read_jdbc_table

__all__ = ["range_predicates", "read_jdbc_table", "read_source", "read_sources", "source_path"]
