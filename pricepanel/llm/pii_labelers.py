"""Recognizers that generate candidate PII spans, and the labelers that vote on them.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Patterns use Java regex syntax. Quantifiers are possessive and
anchored to the start of a character run to avoid quadratic backtracking and stack overflows on very long tokens.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    forall,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from pricepanel.llm.expressions import total

Test = Callable[[Column], Column]

PII_TYPES = "email", "ip", "card", "phone", "ssn", "secret", "name", "address"
# Labeler names and their prior accuracies.
LABELERS = {
    "regex_format": 0.9,
    "regex_lookalike": 0.9,
    "gazetteer": 0.75,
    "context_cue": 0.85,
    "context_edge": 0.85,
}

# Gazetteers: common words and prefixes in English, French, German and Spanish text.
MAIL_DOMAINS = "com org net edu gov info io uk fr de es ch at ca mx"
ROLE_MAILBOXES = "admin info noreply no-reply postmaster sales support webmaster"
PUBLIC_ADDRESSES = (
    r"0\.0\.0\.0 1\.1\.1\.1 8\.8\.8\.8 127\.0\.0\.1 255\.255\.255\.0 255\.255\.255\.255"
)
CARD_ISSUERS = "2[2-7] 30 3[4-8] 4 5[1-5] 6011 62 65"
DIALLING_CODES = "1 7 3[0-4] 39 41 4[3-9] 52 5[4-7] 61 81 86 91"
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
KEY_PREFIXES = "AKIA AIza ghp_ glpat- sk_live_ xoxb-"
PLACEHOLDERS = "changeme example password placeholder redacted your"
GIVEN_NAMES = """Alice Barbara Carlos Carmen Catherine Charles Daniel David Elizabeth Emily Francisco François Hans
    James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda Manuel Maria María Marie Mary Michael
    Michel Monika Nathalie Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie Susan Thomas Ursula
    William"""
NAME_STOPWORDS = """A An And As At Bank By Commons Company Das De Der Die El En Et For Foundation General In Inc La Le Les
    License Los Ltd New Of On Public Que Road Street That The This To Und University"""
STREET_TYPES = (
    "Avenue Ave Boulevard Court Drive Lane Place Road Rd Square Street St Way"
)
TITLES = "Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = "build checksum commit invoice isbn order release serial sku version"
_CUE_SUFFIX_PATTERN = r"(?:\W{1,3}(?:number|no|is|me|at|on)){0,2}\W{1,4}$"


def any_of(patterns: str) -> str:
    """Build a regex alternation from whitespace-separated patterns."""
    return f"(?:{'|'.join(patterns.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def compute_checksum_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        total(
            transform(
                regexp_extract_all(reverse(value), lit("[0-9]"), 0),
                compute_checksum_term,
            )
        )
        % 10
        == 0
    )


def _make_card_validator(min_digits: int) -> Test:
    return lambda value: length(_extract_digits(value)).between(
        min_digits, 19
    ) & _passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_not_null(value: Column) -> Column:
    return value.isNotNull()


def _make_regex_validator(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class PiiRecognizer:
    """A candidate pattern for one PII type, with the labeling rules for its matches.

    ``needs`` is a cheap prefilter regex that the text must match. A match that passes ``certain`` is treated as PII
    regardless of the votes. ``known`` and ``excluded`` are the positive and negative gazetteers, and ``cues`` lists
    the context words that typically precede this type of PII.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    well_formed: Test | None = None
    certain: Test | None = None
    lookalike: str | None = None
    known: str | None = None
    excluded: str | None = None

    def votes(
        self, value: Column, left_context: Column, right_context: Column
    ) -> Column:
        """Return one vote per entry in ``LABELERS`` for a match and its surrounding context."""

        def flag_match(text: Column, pattern: str | None) -> Column:
            return text.rlike(pattern).cast("int") if pattern else lit(0)

        def flag_preceding_cue(cues: str) -> Column:
            return flag_match(
                left_context, rf"(?iu)(?<!\p{{L}}){any_of(cues)}{_CUE_SUFFIX_PATTERN}"
            )

        return array(
            2 * self.well_formed(value).cast("int") - 1 if self.well_formed else lit(0),
            -flag_match(value, self.lookalike),
            when(flag_match(value, self.excluded) == 1, -1).otherwise(
                flag_match(value, self.known)
            ),
            flag_preceding_cue(self.cues) - flag_preceding_cue(NON_PII_CUES),
            -greatest(
                flag_match(left_context, r"[\p{L}\p{N}_/]\z"),
                flag_match(right_context, r"^[\p{L}\p{N}_/]"),
            ),
        )


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_CUES = "contact correo courriel email e-mail mail mailto"
_PHONE_CUES = "call cell fax mobile phone tel tél telefon teléfono téléphone"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

RECOGNIZERS = (
    PiiRecognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_EMAIL_CUES,
        well_formed=_make_regex_validator(r"\.[A-Za-z]{2,}$"),
        certain=_is_not_null,
        lookalike=r"\.(?:png|jpg|gif|svg)$",
        known=rf"\.{any_of(MAIL_DOMAINS)}$",
        excluded=f"^{any_of(ROLE_MAILBOXES)}@",
    ),
    PiiRecognizer(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        needs=r"at[\])]",
        cues=_EMAIL_CUES,
        well_formed=_make_regex_validator(r"\W[A-Za-z]{2,}$"),
        known=rf"\W{any_of(MAIL_DOMAINS)}$",
        excluded=rf"^{any_of(ROLE_MAILBOXES)}\W",
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        cues="client host ip server",
        well_formed=_is_ip,
        certain=_is_ip,
        lookalike=r"^(?:[0-9]\.){3}[0-9]$",
        excluded=f"^{any_of(PUBLIC_ADDRESSES)}$",
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        needs="[0-9]",
        cues="amex card carte karte mastercard tarjeta visa",
        well_formed=_make_card_validator(14),
        certain=_make_card_validator(16),
        lookalike=r"^(?:[0-9]{1,3}[\x20-]){3}",
        known=f"^{any_of(CARD_ISSUERS)}",
        excluded=f"^(?!{any_of(CARD_ISSUERS)})|^(?!3)(?:[0-9][ -]?){{13,15}}$",
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        cues=_PHONE_CUES,
        well_formed=_is_phone,
        certain=_is_phone,
        lookalike=r"^\+[0-9]+\.[0-9]+$|^.{0,7}$",
        known=rf"^\+{any_of(DIALLING_CODES)}",
    ),
    PiiRecognizer(
        "phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?\(?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        needs="[0-9]",
        cues=_PHONE_CUES,
        well_formed=_make_regex_validator(r"^\(?[2-9][0-9]{2}\D+[2-9]"),
        excluded=rf"^\(?{any_of(TOLL_FREE_CODES)}",
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="[0-9]",
        cues="security ssn",
        well_formed=_make_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiRecognizer(
        "secret",
        r"""(?<=[=:] ?["']?)[A-Za-z0-9_+][A-Za-z0-9_+/-]{7,}+""",
        needs="[=:]",
        cues="apikey contraseña key passe passwd password passwort pwd secret token",
        lookalike=f"(?i)^[a-z_/-]+$|^[0-9_/-]+$|^{any_of(PLACEHOLDERS)}",
        known=f"^{any_of(KEY_PREFIXES)}",
    ),
    PiiRecognizer(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_of(TITLES)} ){_CAPITALIZED_WORD_PATTERN} {_CAPITALIZED_WORD_PATTERN}",
        needs=r" (?<=\p{Ll} )\p{Lu}",
        cues=f"{TITLES} name signed sincerely",
        lookalike=r"^(\S+) \1$",
        known=f"^{any_of(GIVEN_NAMES)} ",
        excluded=f"(?:^| ){any_of(NAME_STOPWORDS)}(?: |$)",
    ),
    PiiRecognizer(
        "address",
        rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        needs="[0-9]",
        cues="address adresse dirección lives",
        lookalike=r" (\S+) \1(?: |$)",
        known=rf" {any_of(STREET_TYPES)}(?: |$)",
    ),
)
