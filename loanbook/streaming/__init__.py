"""Structured Streaming jobs that keep mart figures current as postings arrive."""

from loanbook.streaming.collections import (collected_increments, current_collections, postings_stream,
                                            start_collections_stream)

__all__ = ["collected_increments", "current_collections", "postings_stream", "start_collections_stream"]
