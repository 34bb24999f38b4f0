"""Listening reports built from upserted plays and the dimension tables."""
