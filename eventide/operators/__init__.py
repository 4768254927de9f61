"""Reusable DataFrame transformations behind the analyses."""
