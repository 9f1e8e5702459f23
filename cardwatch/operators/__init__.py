"""Operators: fraud rules, type-2 history, key and data-quality checks."""
