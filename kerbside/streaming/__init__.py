"""Incremental versions of the prepare job over a stream of arriving files."""
