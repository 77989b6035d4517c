"""Reusable DataFrame operators: name matching, joins, timelines and dependency graphs."""
