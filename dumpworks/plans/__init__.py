"""Jobs that read, compute and write: sinks, merges into written tables and the flagship report."""
