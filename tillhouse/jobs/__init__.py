"""Restartable jobs that apply the query plans to stored tables and publish their outputs."""
