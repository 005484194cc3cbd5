"""Tests for the cinetally library."""
