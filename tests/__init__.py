"""Tests for the peerfence library."""
