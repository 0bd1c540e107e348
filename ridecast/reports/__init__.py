"""Data and model reports, implemented as DataFrame transformations."""
