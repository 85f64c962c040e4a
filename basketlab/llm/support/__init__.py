"""Shared utilities for corpus operators: text expressions, work tables, task helpers and graphs."""
