"""DataFrame-to-DataFrame operators: search, lookup, projection, insert-if-absent, archival, intake."""
