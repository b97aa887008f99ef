"""Preparing text corpora for language-model training: one module per operator, and
``jobs`` with the runnable jobs over a folder of tables."""
