"""Tests for the careerrank library."""
