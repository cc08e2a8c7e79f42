"""DataFrame-to-DataFrame operators: coverage, hierarchy rollups, merge, statistics."""
