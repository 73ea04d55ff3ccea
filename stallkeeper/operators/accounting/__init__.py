"""Order revenue, sales tax reporting and marketplace ledger reconciliation."""
