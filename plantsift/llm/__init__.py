"""Operators that turn raw text into training data; nothing else in the library imports this package."""
