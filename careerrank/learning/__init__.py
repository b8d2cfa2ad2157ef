"""Models whose parameters are learned from data rather than configured manually."""
