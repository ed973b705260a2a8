"""Batch jobs over the estimate tables: cleaning, table upkeep, checks and reports."""
