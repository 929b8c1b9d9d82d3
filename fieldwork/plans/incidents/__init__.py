"""Incident report jobs."""
