"""Column expressions shared by the reports, features and models."""
