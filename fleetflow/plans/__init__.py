"""Runs that chain the pipeline's steps, and jobs over a folder of feed tables."""
