"""Collecting, labelling and mining product reviews."""
