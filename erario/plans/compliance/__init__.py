"""Audits of the legal minimums for education, teacher pay and health."""
