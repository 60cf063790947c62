"""Tests for the fleetsignals library."""
