"""Tests for the ridecast library."""
