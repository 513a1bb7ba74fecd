"""Scheduled jobs. Each is idempotent and safe to rerun after an interruption at any point."""
