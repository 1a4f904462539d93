"""Fields extracted from stored HTML pages."""
