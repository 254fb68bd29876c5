"""Operators for preparing training text: languages, near copies, benchmark overlap, mixing, token files and more."""
