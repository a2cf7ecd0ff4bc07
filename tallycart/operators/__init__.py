"""Analyses implemented as DataFrame transformations. Each requires only the columns that it uses."""
