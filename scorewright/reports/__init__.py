"""Report functions. Each takes a raw or cleaned Dataset and returns a DataFrame."""
