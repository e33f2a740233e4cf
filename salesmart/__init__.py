"""A retail sales data warehouse on Apache Spark: daily loads, audits, reports and models."""
