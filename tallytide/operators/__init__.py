"""Reusable DataFrame transformations that stay exact and parallel under heavy key skew."""
