"""Evaluation and interpretation reports built from metric and importance tables."""
