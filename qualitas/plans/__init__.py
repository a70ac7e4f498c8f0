"""Verdicts, result records, result stores and the rule runner."""
