"""Analyses built on co-occurrence counts: pre-run checks, alternative cohort definitions and downstream uses."""
