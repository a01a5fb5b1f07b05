"""Readers, schema checks and loaders for the registry exports and external stores."""
