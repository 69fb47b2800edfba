"""Finding personal data in texts.

Regular expressions propose spans, validators confirm them (octet range, digit count, the
Luhn checksum of card numbers, the mod-97 checksum of IBANs), and words near a span
adjust its score.  Four kinds stand on their form alone and are always reported: email,
ip, card and phone.  The weaker kinds are reported when form, checksum and context
together reach ``MIN_SCORE`` and no stronger span overlaps them; an IBAN, confirmed by its
checksum, may share digits with a card number.

Every pattern is read from left to right once, so the time is linear in the text even for
megabytes of digits, dots or at signs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "local_phone", "national_id")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "local_phone": re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![\w-])"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of an IBAN by country, as registered under ISO 13616.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28,
    "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
_IBANS = {length: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{length - 1}}}\b") for length in set(IBAN_LENGTHS.values())}
# Score of a valid span without context; a context word adds CONTEXT_BONUS.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "national_id": 0.3}
CONTEXT_BONUS = 0.3
_CONTEXT = {
    "email": r"e-?mail|contact|correo|courriel|kontakt",
    "ip": r"ip|host|server|address|adresse",
    "card": r"card|visa|mastercard|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "local_phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": r"ssn|social security|national id|identity",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in _CONTEXT.items()}


def passes_luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    total = sum(int(d) for d in digits[::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether an account number passes the ISO 7064 mod-97 check."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return True


def _emails(text: str) -> list[tuple[int, int]]:
    """Every domain after an at sign, extended to the left by the local part."""
    spans, free = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            free = domain.end()
            spans.append((start, free))
    return spans


def _ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers of their country's length that pass the checksum."""
    spans, free = [], 0
    for start in _IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(start[0][:2])
        whole = _IBANS[length].match(text, start.start()) if length and start.start() >= free else None
        if whole and passes_mod97(whole[0].replace(" ", "")):
            free = whole.end()
            spans.append(whole.span())
    return spans


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind and start; positions are code points, end exclusive."""
    if not text:
        return []
    found = [("email", start, end) for start, end in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        ibans = [("iban", start, end) for start, end in _ibans(text)]
        for kind, pattern in _PATTERNS.items():
            found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m.group())]
            found += ibans if kind == "phone" else []
    spans, taken = [], sorted((start, end) for kind, start, end in found if kind in BASE_KINDS)
    for kind, start, end in found:
        around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = _SCORES[kind] + CONTEXT_BONUS * bool(_CONTEXT[kind].search(around))
        if kind not in BASE_KINDS:
            if score < MIN_SCORE or kind != "iban" and any(a < end and start < b for a, b in taken):
                continue
            taken.append((start, end))
        spans.append((kind, start, end, min(1.0, round(score, 2))))
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and ``personal_data``, the spans found in ``text``.

    A column of that name is replaced.  A null or empty text has no spans; repeated rows
    get the same spans, and an empty table gives an empty result.
    """
    scan = F.udf(personal_spans, SPANS, useArrow=True)
    return docs.withColumn("personal_data", scan("text"))
