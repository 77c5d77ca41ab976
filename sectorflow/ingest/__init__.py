"""Ingestion of raw customs, tariff and classification files into cleaned job input tables."""
