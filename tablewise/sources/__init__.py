"""Readers for the tables the jobs work on."""
