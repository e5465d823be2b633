"""Personal data in texts, found from anchors.

One Aho-Corasick pass over a text finds the characters and cues that every
identifier must contain: at-signs, schemes, plus signs, digits and words
such as "account".  From each anchor a local parser expands to the
identifier's boundaries and checks it (digit counts, Luhn, mod 97, number
ranges).  Text without anchors costs one pass and no parsing.

Kinds, in the order in which spans at the same place are listed:

* email, ip, card, phone: the widely used forms, searched from left to
  right; a form that fails its check is skipped whole
* iban: an international account number with right check digits
* account: the identifier that follows a cue such as "account no"
* login: the user part of an address such as ``scheme://user:word@host``
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fitlake.llm.common import in_small_batches

KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")
BASE_KINDS = KINDS[:4]
CUES = ("account", "iban", "passport", "ssn", "tax id", "konto", "cuenta", "compte")

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an account number by country, without spaces.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_ACCOUNT = re.compile(r"(?:[ ]?(?:no|nr|number|id)\b\.?)?[ ]?[:#=]?[ ]?([A-Z0-9][A-Z0-9-]{4,32}[A-Z0-9])(?![A-Za-z0-9-])")
_LOGIN = re.compile(r"([^\s/@:]{1,256}:[^\s/@]{1,256})@")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign, 1))
    found.add_word("://", ("://", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


_ANCHORS = _anchors()


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        value = int(c) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def iban_end(text: str, at: int) -> int:
    """Where the account number that starts at ``at`` ends, or 0.

    Upper-case words and numbers may follow it, so its country's length
    decides; only where that gives no number, the whole stretch is tried."""
    m = _IBAN.match(text, at)
    if not m:
        return 0
    ends = [at + k for k, c in enumerate(m[0]) if c == " "] + [m.end()]
    size = _IBAN_SIZES.get(m[0][:2])
    own = [end for end in ends if len(text[at:end].replace(" ", "")) == size]
    return next((end for end in [*own, m.end()] if passes_mod_97(text[at:end].replace(" ", ""))), 0)


def spans_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in ``text``, in code points,
    end exclusive, by start and then in the order of KINDS."""
    found: list[tuple[int, int, int]] = []
    free = dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for last, (anchor, length) in _ANCHORS.iter(text):
        at = last - length + 1
        if anchor in _DIGITS:
            if at and text[at - 1] in _DIGITS:
                continue
            if at >= free["ip"] and (m := _IP.match(text, at)):
                keep("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                keep("card", at, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
            if at - 2 >= free["iban"] and not text[at - 3 : at - 2].isalnum() and (end := iban_end(text, at - 2)):
                keep("iban", at - 2, end, True)
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                keep("phone", at, m.end(), 9 <= sum(c in _DIGITS for c in m[0]) <= 15)
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                keep("email", start, m.end(), True)
        elif anchor == "://":
            if at + 3 >= free["login"] and (m := _LOGIN.match(text, at + 3)):
                keep("login", m.start(1), m.end(1), True)
        elif at >= free["account"] and not text[at - 1 : at].isalnum() and (m := _ACCOUNT.match(text, last + 1)):
            if sum(c in _DIGITS for c in m[1]) >= 5:
                keep("account", m.start(1), m.end(1), True)
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


def redacted(text: str) -> str:
    """``text`` with each stretch of personal data replaced by its kind, as
    in ``[EMAIL]``; overlapping spans become one stretch named for the first."""
    out, at, end = [], 0, 0
    for kind, start, stop in spans_in(text):
        if start >= end:
            out += [text[at:start], f"[{kind.upper()}]"]
        end = at = max(end, stop)
    return "".join([*out, text[at:]])


def personal_spans(text: Column) -> Column:
    """The spans of a text column as an array; NULL counts as empty."""

    @arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": k, "start": a, "end": b} for k, a, b in spans_in(t.as_py() or "")] for t in texts], _SPANS
        )

    return find(text)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with the array ``into`` of the personal data in each whole
    text: kind, start and end.  A column of that name is replaced; NULL and
    empty texts get an empty array."""
    return in_small_batches(docs).withColumn(into, personal_spans(F.col(text)))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind.
    NULL texts stay NULL; rows, their order and other columns are kept."""

    @arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if (t := x.as_py()) is None else redacted(t) for x in texts], pa.string())

    return in_small_batches(docs).withColumn(text, clean(F.col(text)))


def span_digest(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of ``kinds`` as text: kind:start:end, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
