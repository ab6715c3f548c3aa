"""Inference of restricted attributes from visible ones through functional dependencies."""
