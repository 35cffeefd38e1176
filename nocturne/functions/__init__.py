"""Column-level building blocks: text patterns, clocks, numbers, circular means."""
