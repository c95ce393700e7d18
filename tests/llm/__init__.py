"""Tests for the corpus operators. All texts, messages and insults are synthetic test data."""
