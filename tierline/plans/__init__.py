"""Managed tables and the lifecycle jobs that reshape them."""
