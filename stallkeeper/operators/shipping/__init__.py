"""Shipping operators for postal and courier labels, tracking updates, manifests and cancellations."""
