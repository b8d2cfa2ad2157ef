"""Model dependencies and the materialization of a build's intermediate results."""
