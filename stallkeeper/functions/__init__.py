"""Column expressions for parsing and formatting money, timestamps, text, JSON, XML and delimited files.

Malformed input yields null instead of raising an error.
"""
