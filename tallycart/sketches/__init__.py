"""Approximate aggregations using mergeable, bounded-size sketches, and shopper similarity search."""
