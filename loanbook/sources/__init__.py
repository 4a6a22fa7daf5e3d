"""Readers of the raw source tables and of the stored mart."""

from loanbook.sources.raw import read_source, read_sources, source_row_counts

__all__ = [
    "read_source", "read_sources", "source_row_counts",
    
]
