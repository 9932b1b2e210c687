"""Siltworks keeps a data lake of bronze, silver and gold tables in sync with operational databases."""

__version__ = "0.2.0"
