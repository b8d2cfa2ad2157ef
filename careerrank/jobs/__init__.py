"""Batch jobs: each reads stored data, applies the models and writes a table or a published file."""
