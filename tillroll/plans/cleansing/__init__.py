"""Data cleansing jobs. Each publishes a cleaned copy or a worklist without modifying its input."""
