"""DataFrame building blocks: cleaning, auditing, loading, sampling and skew-safe joins."""
