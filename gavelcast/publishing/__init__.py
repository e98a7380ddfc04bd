"""Publish predictions to export folders for the sales team and a keyed table for downstream systems."""
