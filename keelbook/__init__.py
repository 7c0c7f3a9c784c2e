"""Voyage accounts and earnings analytics for tanker operators, on Apache Spark."""
