"""General-purpose operators that Spark lacks, each handling skew by spreading hot keys over tasks."""
