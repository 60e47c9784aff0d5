"""Runnable jobs: read the raw tables under a root folder, run operators,
store what a model defines and return the result DataFrame."""
