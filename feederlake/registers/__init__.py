"""Validated tables and aggregates built from string-typed load readings and project registers."""
