"""Jaccard similarity between sets, such as the users who rated each of two businesses."""
