"""Road network and traffic count analytics by borough, on Apache Spark."""
