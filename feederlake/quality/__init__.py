"""Data quality checks for delivered files, loaded feeds and cross-layer integrity."""
