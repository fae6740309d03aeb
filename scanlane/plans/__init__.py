"""Runnable jobs: each reads a snapshot folder and returns (or publishes) a result."""
