"""Analyses of cost per student against school outcomes."""
