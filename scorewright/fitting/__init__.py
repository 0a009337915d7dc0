"""Statistical models of the ratings, fitted from Spark aggregates."""
