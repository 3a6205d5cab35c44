"""Staging views, marts, their data tests, and the jobs that build them."""
