"""Capture competitor banners and track them across snapshots."""
