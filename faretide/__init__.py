"""Surge-pricing analytics for ride-hailing data on Apache Spark."""
