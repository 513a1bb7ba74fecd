"""Data sources and sinks: the landing zone, the warehouse, CSV and JDBC."""
