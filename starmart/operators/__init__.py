"""DataFrame operators that Spark lacks, or whose built-in versions process a whole table or key in a single task."""
