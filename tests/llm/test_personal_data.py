"""Personal data against plain patterns, and the kinds that need a word before them. All identifiers are made up."""

import hashlib
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import queries
from marketloom.llm.personal_data import KINDS, find_personal_data, personal_spans, redact_personal_data

PARTS = st.sampled_from(["@", "a", ".", "b.c", "1", "255", "256", "-", " ", "+", "(", ")", "4242424242424242", "4111 1111 1111 1111", "x@y.z", "\n", "é",
                         "000", "_", "192.168.0.1", "+1 (555) 555-0100", "0" * 16, "token=", "://"])


def card(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def by_patterns(text):
    tests = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(len(n.lstrip("0")) < 4 and int(n.lstrip("0") or 0) < 256 for n in t.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", card),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= sum(c.isdigit() for c in t) <= 15)]
    return [(kind, *m.span()) for kind, pattern, valid in tests for m in re.finditer(pattern, text) if valid(m[0])]


@settings(max_examples=1000, deadline=None)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_same_spans_as_the_patterns(text):
    assert [s for s in personal_spans(text) if s[0] in KINDS[:4]] == by_patterns(text)


def found(text):
    return [(kind, text[a:z]) for kind, a, z in personal_spans(text) if kind not in KINDS[:4]]


def test_accounts_secrets_and_logins():
    assert found("IBAN: GB82 WEST 1234 5698 7654 32.") == [("account", "GB82 WEST 1234 5698 7654 32")]
    assert found("IBAN: GB83 WEST 1234 5698 7654 32.") == []
    assert found("his SSN 078-05-1120, account no. 12345678") == [("account", "078-05-1120"), ("account", "12345678")]
    assert found("on account of 12345678 people; accounts 1 and 2") == []
    assert found('api_token = "0a1b2c3d4e5f6a7b8c9d"') == [("secret", "0a1b2c3d4e5f6a7b8c9d")]
    assert found("token = unbelievablylongword, the secret: keep it") == []
    assert found("see https://ann:pw1@host.example/x and https://host.example/") == [("login", "https://ann:pw1@host.example/x")]
    assert personal_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert len(personal_spans("token=" * 200_000 + "a@b" * 200_000)) <= 1


def test_personal_data_job(spark, root, documents):
    want = Counter()
    for doc, text, _ in documents:
        spans = by_patterns(text or "")
        base = ",".join(f"{k}:{a}:{z}" for k, a, z in spans)
        want[doc, *(sum(s[0] == k for s in spans) for k in KINDS[:4]), hashlib.sha256(base.encode()).hexdigest()] += 1
    rows = [r.asDict() for r in queries.personal_data_job(spark, root).collect()]
    assert Counter((r["doc_id"], *(r[f"n_{k}"] for k in KINDS[:4]), r["base_sha256"]) for r in rows) == want


def test_redaction_keeps_the_rest(spark):
    texts = ["write to ann@mail.example, or call +1 (555) 555-0100", "https://ann:pw1@host.example/x", None, "", "nothing here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, spans string")
    assert [r["text"] for r in redact_personal_data(docs).orderBy("id").collect()] == ["write to [email], or call [phone]", "[login]", None, "", "nothing here"]
    assert [len(r["spans"]) for r in find_personal_data(docs).orderBy("id").collect()] == [2, 2, 0, 0, 0]
