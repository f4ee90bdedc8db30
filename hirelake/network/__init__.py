"""Skill co-occurrence analysis: centrality, community detection and frequent itemsets."""
