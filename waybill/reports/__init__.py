"""Operational reports on delays, costs and traffic."""
