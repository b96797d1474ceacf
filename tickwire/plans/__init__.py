"""Jobs: streaming pipelines with explicit paths, and named jobs over a data folder."""
