"""Tests of the training-data jobs use the session of the other tests."""
