"""Operators for sessions, channels, products, search and ad spend from the analytics export."""
