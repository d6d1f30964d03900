"""Jobs over one source directory: each takes (spark, source_dir, ...) and returns a DataFrame."""
