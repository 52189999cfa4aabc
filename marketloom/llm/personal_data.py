"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton over a text lists its anchors: at-signs,
plus signs, digits, the ``://`` of addresses, and words that announce an
identifier or a secret. From each anchor a local parser widens to the
boundaries of what may stand there and validates it. Nothing else of the text
is looked at, and each character is parsed a fixed number of times at most.

Kinds of spans:

* ``email``, ``ip`` (four numbers up to 255), ``card`` (16 to 19 digits with a
  valid check digit), ``phone`` (international, 8 to 15 digits);
* ``account``: an IBAN with valid check digits, a social security number or an
  account number, after a word that announces one;
* ``secret``: a token, key or password that is assigned to such a name;
* ``login``: an address that carries a user name and a password.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import append_column

KINDS = ["email", "ip", "card", "phone", "account", "secret", "login"]
SPANS = "array<struct<kind: string, start: int, stop: int>>"

#: Words before an account or person number, in the four languages of the corpora.
ACCOUNT_CUES = ["iban", "account", "acct", "ssn", "social security", "passport", "konto", "compte", "cuenta"]
#: Names that secrets are assigned to.
SECRET_CUES = ["token", "secret", "password", "passwd", "passwort", "api_key", "apikey", "api-key", "access_key", "private_key"]

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Digits with single separators: whatever address or card starts in such a cluster also ends in it.
CLUSTER = re.compile(r"[0-9]+(?:[ .-][0-9]+)*")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?i:[ -]{0,2}(?:number|nummer|num|no|nr|numéro|número)\b\.?)?[ \t]{0,3}[:#=]?[ \t]{0,3}"
                     r"(?:(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})|(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})|(?P<number>[0-9]{6,18}))(?![A-Za-z0-9])")
SECRET = re.compile(r"""[A-Za-z0-9_]{0,20}["']?[ \t]{0,3}[:=][ \t]{0,3}["']?(?P<value>[A-Za-z0-9+/_.=~-]{16,})""")
LOGIN = re.compile(r"://[^\s/@:\"'<>]+:[^\s/@\"'<>]+@[^\s\"'<>]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors():
    """The automaton. Its values tell the kind of anchor and its length."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for mark, kind in [("@", "at"), ("+", "plus"), ("://", "address"), *((d, "digit") for d in string.digits)]:
        found.add_word(mark, (kind, len(mark)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.capitalize(), cue.title(), cue.upper()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, stop)`` of everything found in ``text``, counted in code
    points, by kind in the order of ``KINDS``, then by start."""
    found: set[tuple[int, int, int]] = set()
    email_end = last_at = digits_end = secret_end = login_end = 0
    for end, (kind, size) in anchors().iter(text):
        start = end + 1 - size
        if kind == "digit":
            if start < digits_end:
                continue
            digits_end = CLUSTER.match(text, start).end()
            if digits_end - start >= 7:
                for m in IP.finditer(text, start, digits_end):
                    if all(len(n := part.lstrip("0")) < 4 and int(n or 0) < 256 for part in m[0].split(".")):
                        found.add((1, *m.span()))
            if digits_end - start >= 16:
                for m in CARD.finditer(text, start, digits_end):
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        found.add((2, *m.span()))
        elif kind == "at":
            domain = DOMAIN.match(text, end + 1)
            if domain:
                before = text[max(email_end, last_at):start]
                name = len(before) - len(before.rstrip(LOCAL_PART))
                if name:
                    email_end = domain.end()
                    found.add((0, start - name, email_end))
            last_at = end + 1
        elif kind == "plus":
            m = PHONE.match(text, start)
            if m and 8 <= sum(map(m[0].count, string.digits)) <= 15:
                found.add((3, *m.span()))
        elif kind == "account":
            m = ACCOUNT.match(text, end + 1)
            if m and not text[start - 1:start].isalpha() and (m.lastgroup != "iban" or iban_valid(m["iban"])):
                found.add((4, *m.span(m.lastgroup)))
        elif kind == "secret":
            m = SECRET.match(text, end + 1) if start >= secret_end else None
            if m:
                secret_end = m.end()
                if re.search("[0-9]", m["value"]) and re.search("[A-Za-z]", m["value"]):
                    found.add((5, *m.span("value")))
        else:
            m = LOGIN.match(text, start) if start >= login_end else None
            if m:
                login_end = m.end()
                before = text[max(0, start - 20):start]
                found.add((6, start - len(before) + len(before.rstrip(string.ascii_letters + string.digits + "+.-")), m.end()))
    return [(KINDS[k], a, z) for k, a, z in sorted(found)]


def find_personal_data(df: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``df`` with the personal data in each text as a list of ``kind``, ``start``
    and ``stop`` (code points, end exclusive). A null or empty text has none;
    spans of different kinds may overlap; rows that repeat stay; a column that
    bears the new name is replaced."""

    def make(texts: pa.Array) -> pa.Array:
        lists = [personal_spans(t) if t else [] for t in texts.to_pylist()]
        return pa.array([[dict(zip(("kind", "start", "stop"), s)) for s in spans] for spans in lists],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))

    return append_column(df, text_col, spans_col, SPANS, make)


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with the kind in brackets in place of each span; spans that overlap become one."""
    out, at = [], 0
    for start, stop, kind in sorted((a, -z, k) for k, a, z in spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, -stop)
    return "".join(out) + text[at:]


def redact_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with personal data blacked out in ``text_col``; nulls stay null."""

    def make(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(t, personal_spans(t)) if t else t for t in texts.to_pylist()], pa.string())

    return append_column(df, text_col, text_col, "string", make)


def spans_text(spans: str, kinds: list[str] | None = None) -> F.Column:
    """Spans as ``kind:start:stop`` joined by commas, of the given kinds only."""
    wanted = F.col(spans) if kinds is None else F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
