"""Test data builders and a simple, unoptimized reference implementation of the jobs."""
