"""Pipelines that span multiple warehouse layers, from single steps to the end-to-end run."""
