"""DataFrame -> DataFrame building blocks: columns, joins, aggregates, cleaning, checks, drift."""
