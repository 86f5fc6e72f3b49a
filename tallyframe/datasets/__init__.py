"""Schemas and shared business rules for each dataset."""
