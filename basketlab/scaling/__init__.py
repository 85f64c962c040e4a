"""Utilities for running jobs safely at scale: size checks, salting and lineage truncation."""
