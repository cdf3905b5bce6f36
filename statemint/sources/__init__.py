"""Readers for landing files, decoded sheets and staged statement tables."""
