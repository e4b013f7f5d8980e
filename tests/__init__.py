"""Tests for heatledger."""
