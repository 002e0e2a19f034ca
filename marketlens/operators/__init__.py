"""DataFrame -> DataFrame analyses built from Spark's own operators."""
