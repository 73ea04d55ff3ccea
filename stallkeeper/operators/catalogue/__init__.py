"""Operators for the product catalogue, offers, listings and their components."""
