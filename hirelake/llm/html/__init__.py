"""Main text extraction from web pages using gradient-boosted trees over DOM nodes."""

from hirelake.llm.html.extractor import Extractor, example_pages, standard_extractor

__all__ = ["Extractor", "example_pages", "standard_extractor"]
