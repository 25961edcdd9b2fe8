"""Runnable jobs and the field catalog."""
