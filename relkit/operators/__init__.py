"""Reusable relational operators, each a lazy DataFrame-to-DataFrame function."""
