"""DataFrame-to-DataFrame operators, grouped by data set."""
