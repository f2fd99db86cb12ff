"""Candidate span extraction, and the regex, gazetteer and context labelers that vote on whether a span is PII."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.pii import gazetteers as lists
from marketloom.llm.pii.base import Span, find_base_spans, is_card, is_ip, is_phone
from marketloom.llm.pii.gazetteers import any_of

CONTEXT_CHARACTERS = 48
FOR, ABSTAIN, AGAINST = 1, 0, -1


@dataclass(frozen=True)
class EntitySpec:
    """Labeler configuration for one PII entity type. All strings are regular expressions.

    ``proposal`` extracts candidates, using capture group 1 if present, and only runs on texts that match ``hint``.
    ``usual_form`` matches the entity's typical format, and ``listed`` matches a gazetteer entry within a value.
    ``cues`` are context keywords that precede a value. An ``ambiguous`` type is rarely PII unless it has a cue or
    matches the typical format.
    """

    cues: str
    proposal: str = ""
    hint: str = "[0-9]"
    usual_form: str = ""
    is_valid: Callable[[str], bool] | None = None
    listed: str = ""
    ambiguous: bool = False


def _is_iban(value: str) -> bool:
    normalized = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


_EMAIL_CUES = any_of("contact correo courriel e-?mail mail reach write")
_CARD_CUES = any_of("amex card carte credit karte mastercard tarjeta visa")
_PHONE_CUES = any_of(
    "call cell fax mobile phone tel telefon teléfono téléphone telephone"
)
_NAME_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_NAME_CUE = rf"(?:{lists.TITLES}\.?|[Nn]ame is|[Nn]ame:|[Ss]igned by) "
_AT = r"(?: ?\[at\] ?| ?\(at\) ?| at )"
_DOT = r"(?: ?\[dot\] ?| ?\(dot\) ?| dot |\.)"

ENTITY_SPECS = {
    "email": EntitySpec(
        _EMAIL_CUES,
        usual_form=r"\w.*\.[A-Za-z]{2,}",
        listed=rf"(?i)\b{lists.TOP_LEVEL_DOMAINS}$",
    ),
    "ip": EntitySpec(
        any_of("address client host ip login"),
        usual_form=r"(?:(?:0|[1-9]\d*)\b\.?){4}",
        is_valid=is_ip,
    ),
    "card": EntitySpec(
        _CARD_CUES,
        usual_form=r"(?:\d{4}[ -]?){4}",
        is_valid=is_card,
        listed=f"^{lists.CARD_ISSUERS}",
    ),
    "phone": EntitySpec(_PHONE_CUES, usual_form=r"\+\d{1,3}[ .-].*", is_valid=is_phone),
    "mailbox": EntitySpec(
        _EMAIL_CUES,
        proposal=rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[a-z][\w-]{{1,62}}+){{1,4}}",
        hint=r"[\[(]at[\])]| dot ",
        usual_form=r".*[\[(]at[\])].*|.* at .* dot .*",
        listed=rf"\b{lists.TOP_LEVEL_DOMAINS}$",
        ambiguous=True,
    ),
    "account": EntitySpec(
        _CARD_CUES,
        proposal=r"\b[0-9]{4}[ .-]?[0-9]{4,6}[ .-]?[0-9]{4,5}(?:[ .-]?[0-9]{4})?\b",
        usual_form=r"(?:\d{4}[ .-]?){4}",
        is_valid=is_card,
        listed=f"^{lists.CARD_ISSUERS}",
        ambiguous=True,
    ),
    "telephone": EntitySpec(
        _PHONE_CUES,
        proposal=(
            r"(?<![\w.-])(?:\+[0-9]{1,3} )?"
            r"(?:\([0-9]{2,5}\) ?[0-9]{3,4}[ .-][0-9]{4}|[0-9]{2,5}(?:[ .-][0-9]{2,4}){2,4})\b"
        ),
        usual_form=r"(?:\+\d+ )?(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}|0\d(?:[ .]\d\d){4}",
        ambiguous=True,
    ),
    "ssn": EntitySpec(
        any_of("security social ssn"),
        proposal=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=lambda value: not re.search(r"^(?:000|666|9)|-00-|-0000", value),
    ),
    "iban": EntitySpec(
        any_of("account bank compte cuenta iban konto transfer"),
        proposal=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        is_valid=_is_iban,
        listed=f"^{lists.IBAN_COUNTRIES}",
    ),
    "birthdate": EntitySpec(
        any_of("birth birthday born dob geboren nacimiento naissance"),
        proposal=r"\b(?:[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3}|[12][0-9]{3}-[01][0-9]-[0-3][0-9])\b",
        ambiguous=True,
    ),
    "secret": EntitySpec(
        any_of("apikey bearer credentials? key passwd password secret token"),
        proposal=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,200}+(?![\w-])",
        usual_form=f"{lists.KEY_PREFIXES}.*",
        ambiguous=True,
    ),
    "address": EntitySpec(
        any_of("address deliver lives? resides? ship"),
        proposal=rf"\b[0-9]{{1,5}} (?:{_NAME_PATTERN} ){{1,3}}{lists.STREET_TYPES}\b",
        listed=rf"\b{lists.STREET_TYPES}$",
    ),
    "person": EntitySpec(
        any_of(f"contact dear name patient signed {lists.TITLES}"),
        proposal=rf"\b(?:{_NAME_CUE}|(?={lists.GIVEN_NAMES} {_NAME_PATTERN}\b))({_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,2}})\b",
        hint=rf"\b(?:{_NAME_CUE}|{lists.GIVEN_NAMES} )[A-ZÀ-Þ]",
        usual_form=rf"{lists.GIVEN_NAMES} (?:\w+ )?{lists.SURNAMES}",
        ambiguous=True,
    ),
}


class Candidate(NamedTuple):
    """A candidate PII span with its matched text and surrounding context."""

    span: Span
    before: str
    value: str
    after: str

    @property
    def kind(self) -> EntitySpec:
        return ENTITY_SPECS[self.span.kind]


def find_candidates(texts: pa.Array) -> Iterator[list[Candidate]]:
    """Yield each text's candidates: its base spans plus any proposed spans that they do not fully cover."""
    hints = ["[0-9@]", *{spec.hint for spec in ENTITY_SPECS.values() if spec.proposal}]
    for text, *hint_matches in zip(
        texts, *(pc.match_substring_regex(texts, hint).to_pylist() for hint in hints)
    ):
        yield (
            _candidates(text.as_py(), dict(zip(hints, hint_matches)))
            if any(hint_matches)
            else []
        )


def _candidates(text: str, hint_matches: dict[str, bool]) -> list[Candidate]:
    spans = list(find_base_spans(text))
    coverage_mask = bytearray(len(text))
    for _, start, end in spans:
        coverage_mask[start:end] = b"\1" * (end - start)
    for kind, spec in ENTITY_SPECS.items():
        if spec.proposal and hint_matches[spec.hint]:
            match_offsets = (
                match.span(match.lastindex or 0)
                for match in re.finditer(spec.proposal, text)
            )
            spans += (
                Span(kind, start, end)
                for start, end in match_offsets
                if 0 in coverage_mask[start:end]
            )

    def build_candidate(span: Span) -> Candidate:
        before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
        return Candidate(
            span,
            before,
            text[span.start : span.end],
            text[span.end : span.end + CONTEXT_CHARACTERS],
        )

    return list(map(build_candidate, spans))


def usual_form(candidate: Candidate) -> int:
    is_well_formed = (
        re.fullmatch(candidate.kind.usual_form, candidate.value)
        and check_digits(candidate) != AGAINST
    )
    return FOR if is_well_formed else ABSTAIN


def check_digits(candidate: Candidate) -> int:
    if candidate.kind.is_valid is None:
        return ABSTAIN
    return FOR if candidate.kind.is_valid(candidate.value) else AGAINST


def placeholder(candidate: Candidate) -> int:
    normalized = re.sub(r"[ .()-]", "", candidate.value)
    return (
        AGAINST
        if re.search(r"(.)\1{7}|12345678|^([^\W\d]{2,20})\2+$", normalized)
        else ABSTAIN
    )


def listed_code(candidate: Candidate) -> int:
    if not candidate.kind.listed:
        return ABSTAIN
    return FOR if re.search(candidate.kind.listed, candidate.value) else AGAINST


def listed_surname(candidate: Candidate) -> int:
    return FOR if re.search(rf"(?i)\b{lists.SURNAMES}\b", candidate.value) else ABSTAIN


def listed_institution(candidate: Candidate) -> int:
    org_or_place_match = re.search(
        rf" (?:{lists.INSTITUTIONS}|{lists.STREET_TYPES})\b", candidate.value
    )
    return (
        AGAINST if candidate.span.kind == "person" and org_or_place_match else ABSTAIN
    )


def cue_before(candidate: Candidate) -> int:
    return (
        FOR
        if re.search(rf"(?i)(?<![^\W_]){candidate.kind.cues}\b", candidate.before)
        else ABSTAIN
    )


def cue_missing(candidate: Candidate) -> int:
    return (
        AGAINST
        if candidate.kind.ambiguous
        and not cue_before(candidate)
        and not usual_form(candidate)
        else ABSTAIN
    )


def filled_in_field(candidate: Candidate) -> int:
    return (
        FOR
        if re.search(
            rf"""(?i){candidate.kind.cues}["']? ?(?:[:=]| is) ?["']?$""",
            candidate.before,
        )
        else ABSTAIN
    )


def impersonal_cue(candidate: Candidate) -> int:
    non_pii_cues = any_of(
        "build checksum commit hash invoice isbn order release serial sha1 sha256 sku version"
    )
    return (
        AGAINST
        if re.search(
            rf"(?i)\b{non_pii_cues}(?: no| number| id)?\W{{1,3}}$", candidate.before
        )
        else ABSTAIN
    )


def among_figures(candidate: Candidate) -> int:
    context = candidate.before + candidate.after
    return AGAINST if 2 * sum(map(str.isdigit, context)) > len(context) else ABSTAIN


REGEX_LABELERS = (usual_form, check_digits, placeholder)
GAZETTEER_LABELERS = (listed_code, listed_surname, listed_institution)
CONTEXT_LABELERS = (
    cue_before,
    cue_missing,
    filled_in_field,
    impersonal_cue,
    among_figures,
)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
