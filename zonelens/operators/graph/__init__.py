"""Iterative graph algorithms over edge tables."""
