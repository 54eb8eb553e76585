"""Column expressions shared by the gates, rules, projections and reports."""
