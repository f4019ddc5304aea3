"""Fast approximate aggregations using mergeable sketches."""
