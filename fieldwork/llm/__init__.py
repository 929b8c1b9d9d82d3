"""Preparing text for language-model training: one module per operator, and
:mod:`fieldwork.llm.jobs` with the jobs that apply them to stored tables."""
