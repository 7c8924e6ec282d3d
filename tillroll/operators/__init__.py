"""DataFrame-to-DataFrame operators built from native Spark expressions."""
