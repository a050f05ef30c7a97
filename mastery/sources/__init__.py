"""Readers, writers and builders at the edges of the jobs."""
