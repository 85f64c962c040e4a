"""Frequent itemset mining, association rules and derived analyses."""
