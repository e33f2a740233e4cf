"""Sources and sinks for the CSV feed, the staging area and the Parquet or database warehouse."""
