"""Idempotent batch jobs over a base directory. Reruns neither duplicate nor lose rows."""
