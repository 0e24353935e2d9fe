"""Test helpers: assertions, synthetic inputs and brute-force reference implementations in pure Python."""
