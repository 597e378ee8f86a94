"""Operators that turn web pages and documents into training data, and the jobs that run them."""
