"""Analyses of sector trade and tariffs."""
