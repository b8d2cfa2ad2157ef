"""Ranking business logic, implemented as DataFrame transformations."""
