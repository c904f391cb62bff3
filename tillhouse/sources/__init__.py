"""Data sources and storage: source extracts, databases and stored tables."""
