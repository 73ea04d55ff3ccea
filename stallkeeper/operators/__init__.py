"""The shop's business logic as DataFrame transformations. Operators never write to tables."""
