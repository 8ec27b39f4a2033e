"""Entry points that read stored tables, apply operators to them and commit the result."""
