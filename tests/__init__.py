"""Tests for the dosetally library."""
