"""Relational operators: quality rules, de-duplication, history, graphs and sketches."""
