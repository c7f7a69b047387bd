"""Table-level operators of the extraction and publishing jobs."""
