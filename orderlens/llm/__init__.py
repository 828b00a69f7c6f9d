"""Operators that turn crawled text into training data, one module per job."""
