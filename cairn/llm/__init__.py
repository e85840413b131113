"""Operators that turn crawled text into training data: cleaning, de-duplication, mixing, packing and search."""
