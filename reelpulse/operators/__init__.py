"""DataFrame-to-DataFrame operators: decode, enrich, aggregate and merge."""
