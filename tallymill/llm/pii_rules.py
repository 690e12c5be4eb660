"""PII rules: the regex, validator, gazetteer and context cues for each kind of PII.

Patterns use Java regex syntax. Possessive quantifiers and a leading lookbehind give the same matches
as the naive patterns, but in linear time and without recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase gazetteers and context cues for English, German, French and Spanish.
GIVEN_NAMES = (
    "alice ana andrea andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel "
    "david elena elizabeth emily emma francisco hans isabel james jane javier jean jennifer john jose josé "
    "joseph juan julia jürgen karen klaus laura linda lucas luis manuel maria marie maría mark mary michael "
    "michel monika nicolas patricia paul peter petra pierre richard robert sabine sarah sophie stefan susan "
    "thomas ursula william wolfgang"
)
SURNAMES = (
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález "
    "johnson jones lefebvre leroy lopez lópez martin martinez martínez meyer miller moreau müller pérez "
    "rodriguez rodríguez sánchez schmidt schneider smith taylor wagner weber williams wilson"
)
STREET_TYPES = "alley ave avenida avenue blvd boulevard calle court drive lane place plaza rd road rue street way"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"
IMPERSONAL_TERMS = (
    "agency association bank city college commons company corporation council county department foundation "
    "general gmbh inc institute international license licence ltd ministry national policy public republic "
    "reserved school service software states united university"
)
IMPERSONAL_CUES = "build chapter checksum commit invoice isbn md5 order page release revision sha1 sha256 sku version"

_MAIL_CUES = "contact correo courriel email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_TITLES = "Dear|Dr|Frau|Herr|Miss|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"


@dataclass(frozen=True)
class PiiRule:
    """``pattern`` matches candidate spans. ``form`` validates a span's format, or returns null to abstain.

    ``gazetteer`` lists words that such spans contain, ``prefixes`` lists their known prefixes, and
    ``cues`` lists context words that appear shortly before them.
    """

    name: str
    pattern: str
    form: Callable[[Column], Column]
    gazetteer: str = ""
    prefixes: str = ""
    cues: str = ""


def _digit_count(span: Column) -> Column:
    return F.length(F.regexp_replace(span, "[^0-9]+", ""))


def _is_ip(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(span: Column) -> Column:
    """Check that the span has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(span, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(_digit_count(span).between(13, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: with its first four characters moved to the end, the number is 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substring(span, 5, 60), F.substring(span, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _accept_if_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: F.when(span.rlike(pattern), True)


def _reject_unless_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: F.when(~span.rlike(pattern), False)


# Each base rule is matched in a separate pass, and its valid matches are always reported.
BASE_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True),
        gazetteer=MAIL_PROVIDERS,
        cues=_MAIL_CUES,
    ),
    PiiRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        cues="address client host ip login",
    ),
    PiiRule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        prefixes="34 37 4 51 52 53 54 55 6011",
        cues="amex card carte karte mastercard tarjeta visa",
    ),
    PiiRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: _digit_count(span).between(9, 15),
        prefixes="+1 +33 +34 +41 +43 +44 +49 +52",
        cues=_PHONE_CUES,
    ),
)

# Extended rules are matched in one pass, between word boundaries; at any position, the first matching rule wins.
EXTENDED_RULES = (
    PiiRule(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda span: ~span.rlike("^(000|666|9)|-00-|-0000"),
        cues="insurance security social ssn",
    ),
    PiiRule(
        "local_phone",
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}",
        _accept_if_matches(r"^(\([2-9]..\)\x20?|[2-9]..-)[2-9]..-"),
        cues=_PHONE_CUES,
    ),
    PiiRule(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?",
        _is_iban,
        cues="account compte cuenta iban konto",
    ),
    PiiRule(
        "birth_date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        _reject_unless_matches("(19|20)[0-9]{2}"),
        cues="birth birthday born dob geboren nacida nacido naissance née",
    ),
    PiiRule(
        "address",
        r"[0-9]{1,5}(?:\x20\p{Lu}\p{Ll}{1,20}){2,4}",
        _reject_unless_matches("^[1-9]"),
        gazetteer=STREET_TYPES,
        cues="address adresse dirección lives resides",
    ),
    PiiRule(
        "name",
        rf"(?=\p{{Lu}})(?!(?:{_TITLES})\b)\p{{Lu}}\p{{Ll}}{{1,20}}+(?:\x20\p{{Lu}}\p{{Ll}}{{1,20}}+){{1,2}}",
        _reject_unless_matches(r"^(\S+) (?!\1\b)"),
        gazetteer=f"{GIVEN_NAMES} {SURNAMES}",
        cues=f"{_TITLES.lower().replace('|', ' ')} name named regards signed sincerely",
    ),
    PiiRule(
        "credential",
        r"(?=[A-Za-z]{0,63}+[0-9]|AKIA)[A-Za-z0-9]{16,128}+",
        _reject_unless_matches("[A-Za-z]"),
        prefixes="AKIA ASIA AIza",
        cues="apikey bearer key passwd password secret token",
    ),
)

PII_RULES = BASE_RULES + EXTENDED_RULES
