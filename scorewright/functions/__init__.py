"""Expression builders shared by all jobs. They take and return Spark SQL expressions, so they compose."""
