"""Readers for databases, files, document dumps and notification topics."""
