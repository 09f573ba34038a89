"""Reusable DataFrame transformations that scale to tables of any size."""
