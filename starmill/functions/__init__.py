"""Column expressions shared by the loads and the reports. All use built-in Spark functions."""
