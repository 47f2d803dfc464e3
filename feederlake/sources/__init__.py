"""Feed definitions and readers for source files and tables."""
