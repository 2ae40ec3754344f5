"""Readers for source tables, landed extract files, attachments and remote databases."""
