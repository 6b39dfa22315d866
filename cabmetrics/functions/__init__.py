"""Column expressions shared by every operator: exact means, calendar fields, sampling, sizing."""
