"""PII detection and redaction using fixed patterns and a weakly supervised span classifier."""

from marketloom.llm.pii.model import PiiModel

__all__ = ["PiiModel"]
