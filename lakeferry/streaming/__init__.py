"""Notification-driven streaming file ingestion, with monitoring and maintenance."""
