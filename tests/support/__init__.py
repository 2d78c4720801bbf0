"""Shared test helpers: sample tables, brute-force reference implementations and assertions."""
