"""Tests for the corpus operators. All texts, URLs and labels they create are synthetic."""
