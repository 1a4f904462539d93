"""Readers for source tables and files, and storage for job outputs."""
