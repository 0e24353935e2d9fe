"""Read-only reports on landing files, notifications and loaded tables."""
