"""Reusable, lazily evaluated DataFrame transformations."""
