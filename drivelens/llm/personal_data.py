"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass over a text finds the few places where personal data can begin or be: at-signs,
plus signs, digits, address schemes and words such as `password`. At each, a small parser for that
kind of anchor expands to the boundaries of the value and validates it. Text without anchors costs
nothing more.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret")

# Words that announce a secret, when "=" or ":" and a value follow.
CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "access_key", "private_key")
# Words that announce an account or identity number, and how many letters and digits it has.
ACCOUNT_CUES = {"account": (6, 30), "iban": (15, 34), "passport": (6, 9), "ssn": (9, 9)}
# Letters and digits of an IBAN by country.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (line.split(":") for line in (
        "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK",
        "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL",
        "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM",
        "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
    ))
    for country in countries.split()
}
SCHEMES = ("http://", "https://", "ftp://", "ssh://", "postgresql://", "mysql://")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
_LOGIN = re.compile(r"[^\s/@:\"'<>]++(?::[^\s/@\"'<>]*+)?@[^\s/@\"'<>]++[^\s\"'<>]*+")
_VALUE = re.compile(r"\w*+[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9_+/=.~-]{8,}+)")
_LABEL = re.compile(
    r"\w*+[\"')]?\s{0,3}+(?:(?:(?:number|no|nr|num|id|code|is)\b\.?|#)\s{0,3}+){0,3}+[\"')]?\s{0,3}+[=:]?\s{0,3}+[\"']?", re.IGNORECASE
)
_LABELLED = re.compile(r"[=:#]|\b(?:number|no|nr|num|id|code)\b", re.IGNORECASE)
_GROUPS = re.compile(r"[A-Za-z]{0,3}+ ?[0-9][A-Za-z0-9]*+(?:[ \xa0-][0-9][A-Za-z0-9]*+){0,33}+")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ \xa0-]?[A-Za-z0-9]){11,30}")
_INSIDE = re.compile(r"[\w+/=~@]|[.,-]\w")  # what follows if a number is only part of a longer value


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in "@+0123456789":
        found.add_word(mark, ("digit" if mark.isdigit() else mark, 1))
    for word in SCHEMES:
        found.add_word(word, ("scheme", len(word)))
    for word in (*CUES, *ACCOUNT_CUES):
        for form in {word, word.upper(), word.capitalize()}:
            found.add_word(form, (word if word in ACCOUNT_CUES else "cue", len(word)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    double = "0246813579"
    total = sum(map(int, digits[-1::-2])) + sum(int(double[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def _octets(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """Split a dotted run of numbers into groups of four, and keep those that are addresses."""
    parts = text[start:end].split(".")
    found, at = [], start
    for i in range(0, len(parts) - 3, 4):
        four = parts[i : i + 4]
        stop = at + len(".".join(four))
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
            found.append((at, stop, "ip"))
        at = stop + 1
    return found


def _iban_end(text: str, start: int) -> int:
    """Where the IBAN at `start` ends, or 0 if there is none of the right length and check digits."""
    found = _IBAN.match(text, start)
    length = IBAN_LENGTHS.get(found[0][:2].upper()) if found else None
    if not length:
        return 0
    places = [i for i, c in enumerate(found[0]) if c.isalnum()][:length]
    number = "".join(found[0][i] for i in places)
    rest = int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97
    end = start + places[-1] + 1
    return end if len(number) == length and rest == 1 and not _INSIDE.match(text, end) else 0


def _account_end(text: str, start: int, cue: str, labelled: bool) -> int:
    """Where the account or identity number at `start` ends, or 0 if there is no valid one.

    It takes as many groups, split by single spaces or hyphens, as its length allows. Only an IBAN proves
    itself; any other number needs a label such as `no.` or a colon before it.
    """
    end = _iban_end(text, start)
    groups = _GROUPS.match(text, start) if not end and labelled and cue != "iban" else None
    if not groups:
        return end
    least, most = ACCOUNT_CUES[cue]
    for stop in [groups.end(), *(start + m.start() for m in reversed([*re.finditer(r"[ \xa0-]", groups[0])]))]:
        number = re.sub(r"[ \xa0-]", "", text[start:stop])
        if least <= len(number) <= most and sum(map(str.isdigit, number)) >= 4 and not _INSIDE.match(text, stop):
            if cue != "ssn" or re.fullmatch(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}", number):
                return stop
    return 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each piece of personal data, in characters, ordered by start and kind."""
    spans: list[tuple[int, int, str]] = []
    mail_end = dotted_end = digits_end = value_end = 0
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= dotted_end:
                dotted_end = _DOTTED.match(text, at).end()
                spans += _octets(text, at, dotted_end)
            if at >= digits_end:
                digits_end = _DIGITS.match(text, at).end()
                if digits_end - at >= 14:
                    number = text[at:digits_end].replace(" ", "").replace("-", "")
                    if 14 <= len(number) <= 19 and _luhn(number):
                        spans.append((at, digits_end, "card"))
        elif anchor == "@":
            start = at
            while start > mail_end and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, at + 1) if start < at else None
            if domain:
                mail_end = domain.end()
                spans.append((start, mail_end, "email"))
        elif anchor == "+":
            phone = _PHONE.match(text, at)
            if phone:
                number = phone[0].rstrip(" ().-")
                if len(number) >= 4 and 10 <= sum(map(str.isdigit, number)) <= 15:
                    spans.append((at, at + len(number), "phone"))
        elif anchor == "scheme":
            login = _LOGIN.match(text, last + 1)
            if login:
                spans.append((at, login.end(), "login"))
        elif at >= value_end:
            if anchor in ACCOUNT_CUES:
                if text[max(at - 1, 0) : at].isalpha() or text[last + 1 : last + 2].isalpha():
                    continue  # part of another word
                start = _LABEL.match(text, last + 1).end()
                end = _account_end(text, start, anchor, bool(_LABELLED.search(text, last + 1, start)))
                if end:
                    value_end = end
                    spans.append((start, end, "secret"))
                    continue
            # An account name, or a number with a slip in it, is still masked if it is one long value.
            value = _VALUE.match(text, last + 1)
            if value and any(map(str.isdigit, value[1])):
                value_end = value.end(1)
                spans.append((value.start(1), value_end, "secret"))
    return sorted(set(spans), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the name of its first kind."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(text: Column) -> Column:
    """The personal data in a text, as an array of (start, end, kind); positions count characters.

    `email`, `ip`, `card` and `phone` are found wherever their form is right. `login` is an address
    with a user name in it, and `secret` a value after a word such as `token`, or an account or identity
    number after one such as `IBAN` or `passport no.`. Spans may overlap. A null text has none.
    """

    def found(texts: pa.Array) -> pa.Array:
        ends, flat = [0], []
        for text in texts:
            flat += find_spans(text.as_py() or "")
            ends.append(len(flat))
        start, end, kind = zip(*flat, strict=True) if flat else ((), (), ())
        values = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(kind, pa.string())], ["start", "end", "kind"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return F.arrow_udf(found, "array<struct<start:long,end:long,kind:string>>")(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`doc_id` and the `spans` of personal data of every document; other columns are ignored."""
    return docs.select("doc_id", personal_data(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind, and `n_chars`, if there, counted anew.

    A null text stays null.
    """

    def masked(texts: pa.Array) -> pa.Array:
        plain = (text.as_py() for text in texts)
        return pa.array([t if t is None else mask(t, find_spans(t)) for t in plain], pa.string())

    out = docs.withColumn("text", F.arrow_udf(masked, "string")(F.col("text")))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
