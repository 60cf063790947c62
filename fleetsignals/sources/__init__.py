"""Data sources and storage: input datasets, tables, topics and the jobs' shared working directory."""
