"""Declared table schemas and rules, typed readers, and physical layouts."""
