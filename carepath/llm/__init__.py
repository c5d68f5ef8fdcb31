"""Preparation of text, vectors, web pages and chat turns for training language models."""
