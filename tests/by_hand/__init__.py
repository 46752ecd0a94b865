"""Tests that run each job on small synthetic inputs and compare against hand-computed results."""
