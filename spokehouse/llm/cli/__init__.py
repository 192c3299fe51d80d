"""Command-line interface for the corpus operators."""
