"""DataFrame -> DataFrame building blocks used by the analysis jobs."""
