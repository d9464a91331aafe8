"""Analyses as functions from DataFrames to lazy result DataFrames."""
