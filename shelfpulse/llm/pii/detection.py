"""Column expressions for detecting PII and credentials in text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.llm.pii.names import FAMILY, FEMALE, MALE, TITLES, given_names

# Entities never start mid-word or with a plain lowercase word, so the regex fails fast at most positions.
_START = r"(?<![A-Za-z0-9])(?!\p{Ll}{0,24}+[\s,])"
_END = r"(?![A-Za-z0-9])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
# Access key prefixes of well-known services.
KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[pousr]_|[sr]k_live_|xox[abp]-)"
# Street types: after the street name in English, before it in French and Spanish, and a suffix in German.
_STREET_ENGLISH = "Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Rd|Blvd|St"
_STREET_FRENCH = "(?:[Rr]ue|[Aa]venue|[Bb]oulevard)(?: de la| des| du| de)?"
_STREET_SPANISH = "(?:Calle|Avenida)(?: de la| del| de)?"
_STREET_GERMAN = "straße|strasse|gasse|allee|platz|weg"
STREET_WORD = rf"(?:{_STREET_FRENCH}|{_STREET_SPANISH}|{_STREET_ENGLISH}|{_STREET_GERMAN})(?!\p{{L}})"
_STREET_NAME = r"\p{Lu}\p{Ll}{1,30}+"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+(?![.,-]\d| \d{3,4}\b)"

# Patterns for entities that are recognized by format. The first matching pattern takes precedence.
ENTITY_PATTERNS = {
    "email": rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d){_END}",
    "card": rf"(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}})(?<!\d\.\d{{15,16}}){_END}",
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_END}",
    "phone": (
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,5}"
        rf"|0[1-9](?:[ .]\d\d){{4}}|0[1-9]\d{{1,3}}[ /-]\d{{3,4}} ?\d{{3,4}}){_END}"
    ),
    "iban": rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}})(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_END}",
    "ipv6": rf"[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}){_END}",
    "secret": rf"{KEY_PREFIX}[A-Za-z0-9_-]{{16,}}+",
    "street": (
        rf"(?:{_HOUSE_NUMBER},? (?:(?:{_STREET_NAME} ){{1,3}}(?:{_STREET_ENGLISH})|{_STREET_FRENCH}(?: {_STREET_NAME}){{1,3}})"
        rf"|(?:{_STREET_SPANISH}(?: {_STREET_NAME}){{1,3}},?|{_STREET_NAME}(?= \d)(?<={_STREET_GERMAN})) {_HOUSE_NUMBER})"
        r"(?![\p{L}\p{N}])"
    ),
}
# A value that contains a digit and is assigned to a password or token. The cheaper lookbehind runs first.
_ASSIGNED_SECRET = (
    r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|secret|token|api_?key|access_key)["']? ?[=:] ?["']?)"""
    r"""(?=[^\s"',;\d]{0,64}+\d)[^\s"',;]{7,}[^\s"',;.)]"""
)
_ENTITY = "|".join([*ENTITY_PATTERNS.values(), _ASSIGNED_SECRET])

_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?+(?![\p{L}\p{N}])"
_TITLE = "|".join(
    re.escape(title) for titles in TITLES.values() for title in titles.split()
)
_KNOWN_GIVEN_NAME = "|".join(given_names(FEMALE) + given_names(MALE))
_PERSON = (
    rf"(?=[\p{{Lu}}гκ])(?<!\p{{L}})(?=\p{{L}}++\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE}) (?:(?:{_TITLE}) )?{_NAME}(?: {_NAME})?|(?:{_KNOWN_GIVEN_NAME})(?: (?:{_KNOWN_GIVEN_NAME}))? {_NAME})"
)


def people(text: Column) -> Column:
    """Extract the parts of person names in ``text`` as an array of ``word, kind`` structs.

    A person name is a title or a known given name followed by capitalised words, the last of which is the
    family name. A given name's gender comes from the name list, falling back to the title.
    """
    all_titles = [title for titles in TITLES.values() for title in titles.split()]

    def parse_name(mention: Column) -> Column:
        words = F.split(mention, " ")

        def classify_word(word: Column, index: Column) -> Column:
            kind = F.coalesce(
                F.when(index == F.array_size(words) - 1, FAMILY),
                *(
                    F.when(word.isin(given_names(gender)), gender)
                    for gender in (FEMALE, MALE)
                ),
                *(
                    F.when(words[0].isin(titles.split()), gender)
                    for gender, titles in TITLES.items()
                ),
            )
            return F.when(
                ~word.isin(all_titles), F.struct(word.alias("word"), kind.alias("kind"))
            )

        return F.array_compact(F.transform(words, classify_word))

    return F.flatten(
        F.transform(
            F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), 0)), parse_name
        )
    )


def candidate_pattern(name_parts: Column) -> Column:
    """Return a regex that matches entities, plus all capitalised words if the text contains person names."""
    with_names, without_names = (
        rf"{_START}(?:{_ENTITY}{name_branch})"
        for name_branch in (rf"|(?<!\p{{L}}){_NAME}", "")
    )
    return F.when(F.array_size(name_parts) > 0, with_names).otherwise(without_names)


def classify_candidate(candidate: Column, name_parts: Column) -> Column:
    """Return the candidate's entity kind, or null for a capitalised word that is not in ``name_parts``."""
    name_kind = F.get(F.filter(name_parts, lambda part: part.word == candidate), 0).kind
    pattern_kinds = (
        F.when(candidate.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in ENTITY_PATTERNS.items()
    )
    return F.when(candidate.rlike(f"^{_NAME}$"), name_kind).otherwise(
        F.coalesce(*pattern_kinds, F.lit("secret"))
    )
