"""Batch sales reports: full refreshes of gold tables, and revenue, customer and network analysis."""
