"""Licence detection by matching ordered sequences of known sentences."""
