"""Tests for the corpus operators. All texts, pages and URLs they generate are synthetic."""
