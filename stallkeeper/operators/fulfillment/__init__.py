"""Packing bench operators: the barcodes required for each order and the result of each bench request."""
