"""An interpretable text quality classifier with one lookup table per feature or feature pair."""

from hirelake.llm.quality.model import QualityModel

__all__ = ["QualityModel"]
