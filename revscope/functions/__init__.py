"""Column-level building blocks: predicates, parsers, key and payload codecs."""
