"""Tests for the logloom library."""
