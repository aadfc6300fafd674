"""Column expression helpers. Nothing in this package triggers a Spark job."""
