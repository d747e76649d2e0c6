"""Structured Streaming variants of cleaning, crime sums and lookups."""

__all__ = [
    
    
]
