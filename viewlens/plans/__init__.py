"""Runnable jobs: each reads the raw tables below a root folder and returns a result."""
