import random
import re
from collections import Counter

from corpus import documents, odd_documents

from deedflow.llm import spelling


def plain_vocabulary(texts, length=5, count=3):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    found = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    return {w: n for w, n in found.items() if len(w) >= length and n >= count}


def one_letter_apart(a, b):
    """Whether dropping or replacing one letter of the longer word gives the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts):
    """Every word compared with every other."""
    near = {w: [o for o in counts if one_letter_apart(w, o)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return found


def test_groups_equal_a_comparison_of_all_words(spark):
    chance = random.Random(8)
    words = ["".join(chance.choice("abcéß") for _ in range(chance.randrange(1, 8))) for _ in range(300)]
    words += ["hello", "hallo", "hell", "hullo", "helllo", "aaaaa", "aaaaaa", "aaaaaaaaaaaa", "aaaaaaaaaaa"]
    counts = {word: chance.choice([3, 6, 6, 12, 24, 50, 200]) for word in words}
    frame = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n long")
    rows = spelling.group_variants(frame).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain_groups(counts)
    assert len(rows) == len(counts)


def test_vocabulary_counts_letters_of_whole_texts(spark):
    texts = ["Straße, Straße; STRASSE ÉCOLE École école×÷x Ωmega naïve-naïve naïve"] * 3 + [None, "", "漢字abcde漢 " * 50_000, "ÿÿÿÿÿ" * 3]
    found = {r.word: r.n for r in spelling.vocabulary(documents(spark, texts)).collect()}
    assert found == plain_vocabulary(texts)
    everything = {r.word: r.n for r in spelling.vocabulary(documents(spark, texts), 1, 1).collect()}
    assert everything == plain_vocabulary(texts, 1, 1)


def test_odd_rows_and_an_empty_table(spark):
    odd = odd_documents(spark)
    assert {r.word for r in spelling.group_variants(spelling.vocabulary(odd)).collect()} == set(plain_vocabulary([r.text for r in odd.collect()]))
    assert spelling.group_variants(spelling.vocabulary(odd.limit(0))).count() == 0
