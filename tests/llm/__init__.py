"""Tests for the corpus operators. All generated texts and vectors are synthetic."""
