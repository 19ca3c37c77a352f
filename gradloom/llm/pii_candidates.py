"""Regex patterns, checksums and classifier features for PII candidates, expressed as SQL.

The patterns use possessive or bounded quantifiers and match only at the start of a character run, so they run in
linear time and use little stack on any input.
"""

from typing import NamedTuple

from gradloom.llm.span_sql import let, matches

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_CONTEXT_CHARS = 40


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def passes_luhn(value: str) -> str:
    doubled_digit_sql = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)]"
    reversed_digits_sql = f"regexp_extract_all(reverse({value}), '[0-9]', 0)"
    terms_sql = f"transform({reversed_digits_sql}, (digit, place) -> IF(place % 2 = 0, int(digit), {doubled_digit_sql}))"
    return f"aggregate({terms_sql}, 0, (total, term) -> total + term) % 10 = 0"


def passes_mod_97(value: str) -> str:
    """Return SQL that validates the IBAN mod-97 checksum, in which A to Z map to 10 to 35."""
    rotated_chars_sql = (
        f"regexp_extract_all(substring({value}, 5) || left({value}, 4), '[0-9A-Z]', 0)"
    )
    remainder_sql = "(rest * IF(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97"
    return f"aggregate({rotated_chars_sql}, 0, (rest, sign) -> {remainder_sql}) = 1"


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. Matches that pass ``proof``, an optional SQL predicate on ``span``, skip the classifier."""

    kind: str
    trigger: str
    pattern: str
    proof: str | None = None


# Cheap checks on the text. A generator's pattern runs only if the prefilter named by its trigger passes.
_PREFILTERS = {
    "at": "contains(text, '@')",
    "spelled": r"text RLIKE r'(?i) at |[\[(]at[\])]'",
    "digit": r"text RLIKE r'\A[^0-9]*+[0-9]'",
}

_EMAIL_LOCAL_PART = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"

RULES = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length({extract_digits('span.value')}) BETWEEN 16 AND 19 AND {passes_luhn('span.value')}",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({extract_digits('span.value')}) BETWEEN 8 AND 15",
    ),
)

GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}+",
    ),
    CandidateGenerator(
        "email",
        "spelled",
        rf"(?i){_EMAIL_LOCAL_PART}(?: at | ?[\[(]at[\])] ?){_DOMAIN_LABEL}(?:(?:\.| dot | ?[\[(]dot[\])] ?){_DOMAIN_LABEL}){{1,8}}+",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![\w.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?!\w)"
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card", "digit", r"(?<![\w.-])[0-9](?:[ .-]?[0-9]){12,18}(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\w+./-])\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,14}(?!\w|[ .-][0-9]{4})",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\w+./-])(?:\+?1[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "ssn", "digit", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
)

# Context keywords that typically precede PII, and those that precede similar-looking non-PII numbers.
_PII_KEYWORDS = (
    "tel|tél|phone|telefon|teléfono|mobile|cell|call|fax|mail|email|contact|card|carte|karte|tarjeta|visa|amex"
    "|ssn|social|iban|account|konto|ip|host"
)
_NON_PII_KEYWORDS = "order|invoice|isbn|version|build|serial|sku|ref|id|no|total|price|date|time|tracking|part|page|item"
_UNITS = "%|€|usd|eur|kg|km|ms|bytes|people|views"

# Classifier features of a candidate ``span``: small integer counts and binary flags.
FEATURES = (
    *(f"int(span.kind = '{kind}')" for kind in KINDS),
    "length(span.value)",
    f"length({extract_digits('span.value')})",
    *(
        f"regexp_count(span.value, r'{pattern}')"
        for pattern in ("[0-9]+", "[.]", "-", " ", ":", "::", "/", r"[(\[]", "[+]")
    ),
    "length(regexp_extract(span.value, '[0-9]+', 0))",
    "length(regexp_extract(span.value, '[0-9]+$', 0))",
    r"int(span.value RLIKE r'^\D*0')",
    r"int(span.value RLIKE r'^\D*[2-6]')",
    r"int(span.value RLIKE r'(?i)(\.|dot\W+)[a-z]{2,4}$')",
    r"int(span.value RLIKE r'(?i)^\S++ at [^\s(\[]++$')",
    r"int(span.value RLIKE r'\b(25[6-9]|2[6-9]\d|[3-9]\d\d)\b')",
    f"int({passes_luhn('span.value')})",
    f"int(span.kind = 'iban' AND {passes_mod_97('span.value')})",
    *(
        rf"int(span.before RLIKE r'(?iU)\b({keywords})\b(\W+\w+)?\W*$')"
        for keywords in (_PII_KEYWORDS, _NON_PII_KEYWORDS)
    ),
    rf"int(span.before RLIKE r'[$€£#]\s?$' OR span.after RLIKE r'(?i)^\s?({_UNITS})(?!\w)')",
)
FEATURE_VECTOR = f"array({', '.join(FEATURES)})"


def candidate_spans_sql(generators: tuple[CandidateGenerator, ...]) -> str:
    """Return SQL for the spans that the generators match in ``text``, each with its ``kind`` and ``proven`` flag."""

    def build_generator_sql(generator: CandidateGenerator) -> str:
        matches_sql = f"filter({matches('text', generator.pattern, _CONTEXT_CHARS)}, span -> {generator.proof or 'true'})"
        fields_sql = ", ".join(
            f"span.{name} AS {name}"
            for name in ("start", "end", "value", "before", "after")
        )
        struct_sql = f"struct({fields_sql}, '{generator.kind}' AS kind, {generator.proof is not None} AS proven)"
        return f"IF(holds.{generator.trigger}, transform({matches_sql}, span -> {struct_sql}), array())"

    prefilters_sql = ", ".join(
        f"({predicate}) AS {name}" for name, predicate in _PREFILTERS.items()
    )
    return let(
        "holds",
        f"struct({prefilters_sql})",
        f"concat({', '.join(map(build_generator_sql, generators))})",
    )
