"""Table sources and sinks: input files, data generators and the catalog."""
