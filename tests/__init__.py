"""Tests for flatledger."""
