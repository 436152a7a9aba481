"""PII kind definitions: candidate patterns, validators, and positive and negative keywords.

All patterns run in linear time without stack growth on any input: quantifiers are possessive, and a lookbehind
anchors matches that can only begin at the start of a run of characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import let


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` matches candidates. For a ``base`` kind, candidates that pass ``valid`` are reported regardless of
    the votes. Keyword lists are space-separated. ``typical`` and ``impersonal`` are matched against the candidate's
    words, and ``cues`` against the words just before it.
    """

    name: str
    pattern: str
    needs: str | None = None
    valid: Callable[[Column], Column] | None = None
    base: bool = False
    typical: str = ""
    impersonal: str = ""
    cues: str = ""


# Cheap checks, referenced by ``PiiKind.needs``, that a text must pass before that kind's pattern is run.
PREFILTERS = {
    "at_sign": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "spelt_sign": lambda text: text.contains("at]")
    | text.contains("at)")
    | text.contains(" dot "),
}

# Gazetteers: common given and family names, email domains, street types and IBAN country codes.
PERSON_NAMES = (
    "ahmed alice ali ana anna antonio bob carlos carmen charles chen claire daniel david elena elizabeth emily emma "
    "fatima francois hans hassan ivan james jane javier jean jennifer john jose joseph juan julia klaus laura linda "
    "lucia luis maria marie mark mary michael mohamed olivia omar paul peter pierre priya richard robert sarah "
    "sophie stefan susan thomas wei william yuki brown davis doe dubois dupont fischer garcia gonzalez johnson jones "
    "khan kim lopez martin martinez miller müller nguyen patel rodriguez schmidt singh smith taylor wang williams"
)
MAIL_DOMAINS = "gmail gmx hotmail icloud mail outlook proton yahoo com de edu es fr gov io net org uk"
STREET_WORDS = "avenida ave avenue blvd boulevard calle court drive lane platz rd road rue st strasse straße street"
IBAN_COUNTRIES = "AE AT BE CH CZ DE DK EG ES FI FR GB GR IE IT LU NL NO PL PT SA SE TR"

# Keywords that indicate shared mailboxes, and names of organisations, places and documents.
ROLE_WORDS = "admin help info noreply postmaster sales support webmaster"
INSTITUTION_WORDS = (
    "act agreement association bank city college commons company corp council county department foundation general "
    "group inc institute licence license ltd national new north press public river saint san school software south "
    f"state states united university {STREET_WORDS}"
)

# Context keywords that precede PII or, for the negative cues, numbers that only resemble PII.
MAIL_CUES = "contact correo courriel email mail reach write"
PHONE_CUES = (
    "call cell fax mobile phone reach tel telefon telephone teléfono téléphone whatsapp"
)
NAME_CUES = "attn contact dear dr frau hello herr hi madame miss mme monsieur mr mrs ms name patient prof señor signed"
NEGATIVE_CUES = "build doi invoice isbn item model order part published release section serial sku ticket version"

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_AT = r"(?: ?[\[(]at[\])] ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_NOT_A_NAME = "|".join(
    word.capitalize() for word in f"{NAME_CUES} {PHONE_CUES} ask the this".split()
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def validate_digits(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substring(digits, -position, F.lit(1))
            doubled = F.translate(digit, "0123456789", "0246813579")
            return acc + F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), validate_digits)


def _passes_mod_97(value: Column) -> Column:
    def add_character(acc: Column, character: Column) -> Column:
        return (
            acc * F.when(character > "9", 100).otherwise(10)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    rotated = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return F.aggregate(rotated, F.lit(0), add_character) == 1


def _full_match(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _full_match_or_abstain(pattern: str) -> Callable[[Column], Column]:
    """Build a validator that returns true on a full match and null (abstain) otherwise."""
    return lambda value: F.when(_full_match(pattern)(value), True)


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        valid=lambda value: F.lit(True),
        base=True,
        typical=MAIL_DOMAINS,
        impersonal=ROLE_WORDS,
        cues=MAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="digit",
        valid=_full_match(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        base=True,
        cues="address client from host ip login",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="digit",
        valid=_passes_luhn,
        base=True,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="digit",
        valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        base=True,
        cues=PHONE_CUES,
    ),
    PiiKind(
        "spelt_email",
        rf"(?<![\w.+-])[\w.+-]++(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++| at [\w-]++(?:{_DOT}[\w-]++)++)",
        needs="spelt_sign",
        valid=_full_match_or_abstain(rf"[\w.+-]++{_AT}.*"),
        typical=MAIL_DOMAINS,
        impersonal=ROLE_WORDS,
        cues=MAIL_CUES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w.-])(?:\(\d{2,5}\) ?|\d{3,5}[ ./-]?)\d{3,4}[ .-]?\d{4}(?!\w)|(?<![\w.-])0\d(?:[ .]\d\d){4}(?!\w)",
        needs="digit",
        valid=_full_match_or_abstain(
            r"\(\d+\) ?\d+[ .-]\d+|\d{3}([.-])\d{3}\1\d{4}|0\d(?:[ .]\d\d){4}"
        ),
        cues=PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        needs="digit",
        valid=_full_match(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        cues="id security social ssn taxpayer",
    ),
    PiiKind(
        "iban",
        rf"\b(?:{IBAN_COUNTRIES.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?\d{{1,3}})?\b",
        needs="digit",
        valid=_passes_mod_97,
        cues="account bank compte cuenta iban konto transfer",
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\w)",
        needs="digit",
        cues="birth birthday born dob geboren nacida nacido née",
    ),
    PiiKind(
        "address",
        rf"(?<![\w.])\d{{1,5}} (?:{_CAPITALISED} ){{1,3}}(?iu:{STREET_WORDS.replace(' ', '|')})\b",
        needs="digit",
        typical=STREET_WORDS,
        cues="address adresse deliver dirección live lives resides ship",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_NOT_A_NAME}) ){_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}",
        typical=PERSON_NAMES,
        impersonal=INSTITUTION_WORDS,
        cues=NAME_CUES,
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
