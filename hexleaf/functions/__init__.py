"""Expression builders that take and return Spark SQL strings, for use in `selectExpr`, `where` and `spark.sql`."""
