"""Salary modelling: the boosted-tree model, its evaluation, and skill premium estimation."""
