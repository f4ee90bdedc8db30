"""Schedulable pipeline jobs. Each one composes operators and commits their results."""
