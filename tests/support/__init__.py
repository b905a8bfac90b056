"""Test helpers: edge-case data, pure Python reference implementations of jobs, and comparisons."""
