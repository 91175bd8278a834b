"""Prepare landed feed responses for loading: flatten, profile, clean, resolve and validate."""
