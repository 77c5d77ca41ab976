"""Incremental updates of stored tables from deliveries, revisions and amendments."""
