"""Order processing from feed ingestion to acceptance, and the status log used by all downstream steps."""
