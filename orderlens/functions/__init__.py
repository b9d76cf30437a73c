"""Column expressions shared by the loaders and the reports."""
