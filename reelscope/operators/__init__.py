"""Reusable DataFrame operators: relational helpers, ranking and top-k, iterative graph jobs."""
