"""Tests for the corpus operators. All inline texts, URLs and vectors are synthetic test data."""
