"""Composed jobs.  Each job takes a session and the folder holding its input tables."""
