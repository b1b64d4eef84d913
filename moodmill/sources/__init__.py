"""Readers for landing zone posts and videos, uploaded files, datasets and lexicons."""
