"""Structured Streaming jobs that incrementally update a store as responses land.

Each job takes a streaming DataFrame and a store, processes all available data, and stops. On restart,
it resumes from its checkpoint. Rows may arrive out of order and arbitrarily late.
"""
