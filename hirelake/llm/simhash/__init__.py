"""Near-duplicate detection using SimHash fingerprints and a Gray-order search index."""

from hirelake.llm.simhash.fingerprint import simhash
from hirelake.llm.simhash.groups import drop_near_duplicates, near_duplicate_groups

__all__ = ["drop_near_duplicates", "near_duplicate_groups", "simhash"]
