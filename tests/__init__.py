"""Tests of the cartlens package."""
