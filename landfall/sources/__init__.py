"""Sources and sinks: the landing tree, file footers, staged rows, catalog targets, the load log."""
