"""DataFrame operators: dedup, change history, vault loads, sinks, joins, checks, measures."""
