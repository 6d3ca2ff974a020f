"""Models trained on the archive. Features are Spark aggregations; training uses MLlib or further aggregations."""
