"""Relational building blocks, reshaping for reports, and running totals."""
