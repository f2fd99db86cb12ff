"""Weakly supervised toxicity scoring: labeling functions, a label model, and a classifier trained on its labels."""

from marketloom.llm.toxicity.model import ToxicityModel

__all__ = ["ToxicityModel"]
