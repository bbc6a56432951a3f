"""Declarative definitions of the feeds, layer schemas and gold tables."""
