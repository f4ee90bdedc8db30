"""PII detection and redaction using regex patterns and a skip-chain conditional random field."""

from hirelake.llm.pii.tagger import Tagger, example_passages, standard_tagger

__all__ = ["Tagger", "example_passages", "standard_tagger"]
