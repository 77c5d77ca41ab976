"""Pipelines from product trade to sector results: single runs, batch requests and full rebuilds."""
