"""Publish trade and bound tariff rates to the catalog, and run SQL files against them."""
