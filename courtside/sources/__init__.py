"""Source file readers, and storage for keyed tables in the Spark catalog or a SQL database."""
