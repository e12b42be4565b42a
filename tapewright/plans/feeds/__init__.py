"""Typed tables and tick analytics built from recorded live feed frames."""
