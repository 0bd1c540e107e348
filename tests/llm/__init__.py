"""Tests for the corpus operators. All texts defined here are synthetic."""
