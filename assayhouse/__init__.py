"""Bronze, Silver and Gold tables for a bank's transaction feed, built on Apache Spark."""
