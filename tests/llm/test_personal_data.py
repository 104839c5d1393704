"""Personal data against plain regular expressions.  All names, numbers and addresses are made up here."""

from __future__ import annotations

import random
import re

import pytest

from matchlytics.llm import personal_data

DOCS = "doc_id long, text string, `row` int, kind string, spans string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text: str | None) -> list[tuple]:
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def results(spark, texts: list) -> dict:
    rows = [(i, text, 1, "k", "s") for i, text in enumerate(texts)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    return {row.doc_id: [tuple(span) for span in row.spans] for row in found}


def test_fixed_forms_equal_plain_expressions(spark):
    rng = random.Random(4)
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1112", "00000000000000", "5500005555555559"]
    parts = ["a.b@c.de", "@", ".", "+", "1.2.3.4", "256.1.1.1", "00255.0.0.1", "+1 (555) 010-0199", " ", "-", "é", "😀", "x_y", "7", "\n", *cards]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", "a" * 9_000, "1" * 9_000, "1 " * 90_000, "a." * 3_000 + "@" + "b." * 90_000 + "c", "+" * 9_000, "x@y.z_q@r.s"]
    texts += ["+1" + "(" * 100_000, "9.9.9.9 " * 20_000]
    found = results(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [span[:3] for span in found[i] if span[3]] == plain(text), text[:200]


@pytest.fixture(scope="module")
def surroundings():
    known = [f"Text {i}. Phone: +1 555 010 {1000 + i} or Mail: user{i}@mail.example for more" for i in range(12)]
    unseen = ["Phone: (555) 010-7777 works", "Mail: joann at home dot example today", "Serial (555) 010-7777 stays, number 5550108888 too"]
    return [*known, *unseen, "the number 5550109999 means nothing", "look at me dot"] + ["no data here, number one"] * 30


def test_surroundings_give_unseen_identifiers_away(spark, surroundings):
    found = results(spark, surroundings)
    text = surroundings[12]
    assert found[12] == [("phone", text.index("("), text.index(" works"), False)]
    assert [(kind, surroundings[13][start:end]) for kind, start, end, _ in found[13]] == [("email", "joann at home dot example")]
    # The number known from elsewhere is found again; the other one isn't.
    assert [(kind, surroundings[14][start:end]) for kind, start, end, _ in found[14]] == [("phone", "(555) 010-7777")]
    assert all(not found[i] for i in range(15, len(surroundings)))
    assert all([span[:3] for span in found[i]] == plain(surroundings[i]) for i in range(12))


def test_no_rows_and_repeated_rows(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a@b.example", 0, "", "")] * 3
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()
    assert [(row.doc_id, [tuple(span) for span in row.spans]) for row in found] == [(None, [("email", 0, 11, True)])] * 3
