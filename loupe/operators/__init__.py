"""Reusable table operators composed from DataFrame primitives."""
