"""Score, link and rank basketball careers with Spark."""

from careerrank.config import Calendar, LinkModel, Settings, Weights

__all__ = ["Calendar", "LinkModel", "Settings", "Weights"]
