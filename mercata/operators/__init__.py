"""Relational building blocks shared by the reports (predicates and aggregates)."""
