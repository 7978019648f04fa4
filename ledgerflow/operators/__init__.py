"""Reusable DataFrame transforms; each works on batch and streaming DataFrames alike
unless its docstring says otherwise."""
