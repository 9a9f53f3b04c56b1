"""DataFrame-to-DataFrame operators: aggregation, windows, keyed order, joins, routing, sinks."""
