"""Labeling functions for weak supervision: cheap, noisy rules that each vote on a text or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.toxicity.terms import DiscriminativeTerm, TermIndex


@dataclass(frozen=True)
class LexiconLabeler:
    """Votes if its terms match at least ``min_words`` distinct words in one passage of a text."""

    name: str
    terms: frozenset[str]
    says_toxic: bool = True
    min_words: int = 1


@dataclass(frozen=True)
class RegexLabeler:
    """Votes if a regular expression, in RE2 syntax, matches anywhere in a text."""

    name: str
    pattern: str
    says_toxic: bool = True


Labeler = LexiconLabeler | RegexLabeler

# Abusive terms by category. A trailing asterisk matches any suffix.
ABUSE_LEXICONS = {
    "belittling": "cretin* dimwit* dumb dumbass halfwit* idiot* imbecile* moron* retard retarded stupid",
    "contempt": "clown creep disgusting filth loser losers lowlife pathetic scum scumbag* trash vermin worthless",
    "profanity": "asshole* bastard* bitch* bullshit cunt* dickhead* fuck* motherfu* shit shitty slut* wanker* whore*",
    "other_languages": "abruti arschloch cabrón connard dummkopf estúpido gilipollas hurensohn imbécil* salope",
}
COURTESY_LEXICON = "appreciate bitte danke gracias grateful kindly merci please regards sincerely thank thanks"

DEFAULT_LABELERS: tuple[Labeler, ...] = (
    *(
        LexiconLabeler(category, frozenset(words.split()))
        for category, words in ABUSE_LEXICONS.items()
    ),
    LexiconLabeler(
        "varied_abuse",
        frozenset(" ".join(ABUSE_LEXICONS.values()).split()),
        min_words=2,
    ),
    LexiconLabeler("courtesy", frozenset(COURTESY_LEXICON.split()), says_toxic=False),
    RegexLabeler(
        "name_calling",
        r"(?i)\byou(?:'re| are)? (?:such an? |an? )?(?:useless|ugly|piece of|waste of)\b",
    ),
    RegexLabeler(
        "threat",
        r"(?i)\b(?:kill|hurt|strangle|beat) your?(?:self)?\b|\byou (?:should|deserve to) die\b",
    ),
    RegexLabeler(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you|i hate you)\b",
    ),
    RegexLabeler(
        "masked_profanity",
        r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t)",
    ),
    RegexLabeler("shouting", r"(?:[A-Z]{3,}!* ){2}[A-Z]{3,}!"),
)

HIGH_PRECISION_THRESHOLD = 0.9


def build_learned_labelers(terms: Sequence[DiscriminativeTerm]) -> list[Labeler]:
    """Build lexicon labelers from the toxic terms learned from labelled texts.

    Each is stricter than the previous one, forming a dependency chain that the label model can represent exactly.
    """
    lexicon = frozenset(term for term, _ in terms)
    high_precision_terms = frozenset(
        term for term, precision in terms if precision >= HIGH_PRECISION_THRESHOLD
    )
    labelers = [
        LexiconLabeler("learnt_any", lexicon),
        LexiconLabeler("learnt_varied", lexicon, min_words=2),
        LexiconLabeler("learnt_burst", lexicon, min_words=3),
        LexiconLabeler("learnt_sure", high_precision_terms, min_words=3),
    ]
    return [labeler for labeler in labelers if labeler.terms]


def apply_labelers(
    labelers: Sequence[Labeler], texts: pa.Array, term_index: TermIndex
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per labeler."""
    vocabulary = sorted(
        set().union(
            *(
                labeler.terms
                for labeler in labelers
                if isinstance(labeler, LexiconLabeler)
            )
        )
    )
    positions, term_ids = term_index.matches(vocabulary)
    votes = np.zeros((len(texts), len(labelers)), bool)
    for i, labeler in enumerate(labelers):
        if isinstance(labeler, RegexLabeler):
            votes[:, i] = pc.match_substring_regex(texts, labeler.pattern)
            continue
        matches = positions[
            np.array([term in labeler.terms for term in vocabulary], bool)[term_ids]
        ]
        votes[:, i] = (
            term_index.bursts(matches, term_index.owners[matches], len(texts))
            >= labeler.min_words
        )
    return votes
