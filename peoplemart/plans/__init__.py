"""Runnable jobs: each reads the raw tables of a source folder and returns a result."""
