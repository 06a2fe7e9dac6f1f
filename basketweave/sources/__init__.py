"""Readers and writers: purchase lines, saved predictions, model tables."""
