import random
import re

from corpus import documents, odd_documents

from deedflow.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The four patterns as they are written, checked afterwards."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if fits[kind]:
                yield pd.Span(kind, *match.span())


def test_fixed_spans_equal_the_plain_patterns():
    chance = random.Random(4)
    pieces = ["a@b.c", "@", ".", "-", " ", "+1", "(", "12", "255", "4539578763621486", "0", "x", "é", "+", "1.2.3.4", "a.b@c-d.e.f", "\n", "49 927", "٣"]
    for _ in range(20_000):
        text = "".join(chance.choice(pieces) for _ in range(chance.randrange(1, 14)))
        order = {k: i for i, k in enumerate(pd.KINDS)}
        assert pd.fixed_spans(text) == sorted(plain_spans(text), key=lambda s: (s.start, order[s.kind])), text


def test_long_runs_of_digits_and_signs_take_linear_time():
    for text in ("1" * 200_000, "1." * 100_000, "a@" * 100_000, "1-" * 100_000, "Ab " * 60_000, "a-" * 100_000):
        pd.proposals(text, pd.fixed_spans(text))


def test_reliable_proposals_are_learnt_and_masked(spark):
    """Invented secrets and names among ordinary long words, made up for the test."""
    chance = random.Random(5)
    texts = []
    for i in range(300):
        secret = "".join(chance.choice("0123456789abcdef") for _ in range(40))
        texts.append(f'token = "{secret}" was seen' if i % 3 == 0 else f"see section-with-a-long-name-{i % 7} or mail me{i}@example.com")
    frame = documents(spark, texts)
    rows = {r.doc_id: r for r in pd.list_spans(frame).collect()}
    assert all([s.kind for s in rows[i].spans] == (["secret"] if i % 3 == 0 else ["email"]) for i in range(300))
    masked = {r.doc_id: r.text for r in pd.redact_documents(frame).collect()}
    assert masked[0] == 'token = "<SECRET>" was seen' and masked[1] == "see section-with-a-long-name-1 or mail <EMAIL>"


def test_odd_rows_and_empty_tables(spark):
    frame = odd_documents(spark)
    assert pd.list_spans(frame).count() == frame.count() == pd.redact_documents(frame).count()
    assert pd.list_spans(frame.limit(0)).collect() == []
    assert pd.redact_documents(frame).schema == frame.schema
