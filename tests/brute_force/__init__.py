"""Brute-force reference implementations of the jobs in plain Python, sharing no logic with the library."""
