"""Readers for the raw tables, landing jobs and the versioned warehouse."""
