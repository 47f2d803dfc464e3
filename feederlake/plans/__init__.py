"""Definitions and update logic for the silver and gold tables."""
