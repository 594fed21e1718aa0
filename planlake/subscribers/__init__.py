"""Subscriber entity resolution and address standardisation."""
