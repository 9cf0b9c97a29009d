"""Tokenizer alignment against whole-text tokenization and a comparison of all token pairs."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from churnscope.llm import alignment


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.read_vocabularies()


def plain_alignment(aligner, text):
    """(a ids, b ids, groups, links) of a text tokenized as a whole, or None without tokens."""
    if not text:
        return None
    data = (" " + text).encode()
    sides = []
    for ids, spelled in ((aligner._a.encode(" " + text, add_special_tokens=False).ids, aligner._a_bytes), (aligner._b.encode(text), aligner._b_bytes)):
        if b"".join(spelled[i] for i in ids) != data:
            return None
        end, spans = 0, []
        for i in ids:
            spans.append((i, end, end := end + len(spelled[i])))
        sides.append(spans)
    a, b = sides
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = ";".join(
        "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in sides)
        for low, high in zip([0, *cuts], cuts)
    )
    return len(a), len(b), groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


def brute_force(aligner, rows):
    found = {k: plain_alignment(aligner, text) for k, text in rows}
    count = Counter(link for f in found.values() if f for link in f[3])
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    out = []
    for k, f in found.items():
        if f is None:
            out.append((k, 0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, groups, links = f
            best = sum(count[link] == highest[link[1]] for link in links)
            out.append((k, n_a, n_b, groups.count(";") + 1, len(links), best, sum(count[link] for link in links), hashlib.sha256(groups.encode()).hexdigest()))
    return sorted(out)


def made_up_texts(seed=5, n=150):
    draw = random.Random(seed)
    words = ["the", "thein", "Übergröße", "naïve", "42,000", "don't", "日本語", "🙂", "<|endoftext|>", "<s>", "a▁b", "x" * 90, "é", "\x00", " ", "　", "ende."]
    gaps = [" "] * 12 + ["  ", "\n", " \n ", "\t", "\r\n", "   \t", "  "]
    common = words[:10] + words[-1:]
    texts = ["".join(draw.choice(common if k % 4 else words) + draw.choice(gaps) for _ in range(draw.randint(1, 25))) for k in range(n)]
    return texts + [" " + texts[0], texts[1].strip(), texts[1].strip(), "", None, " ", "   ", "\n", "a", "a ", " ▁"]


def test_statistics_match_a_plain_alignment(spark, documents, vocabularies):
    rows = list(enumerate(made_up_texts()))
    got = alignment.link_statistics(documents([t for _, t in rows]), vocabularies)
    assert sorted(map(tuple, got.collect())) == brute_force(alignment.Aligner(*vocabularies), rows)


def test_groups_are_spelled_out(documents, vocabularies):
    texts = made_up_texts(seed=6, n=20)
    aligner = alignment.Aligner(*vocabularies)
    got = {r.doc_id: (r.lang, r.groups) for r in alignment.token_groups(documents(texts), vocabularies, "lang").collect()}
    assert got == {k: ("en", (plain_alignment(aligner, t) or ("", "", ""))[2]) for k, t in enumerate(texts)}


def test_long_texts_and_empty_tables(documents, vocabularies):
    rows = alignment.link_statistics(documents([" " * 300_000, "the " * 100_000, "y" * 200_000]), vocabularies).collect()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].n_a == 100_001 and by_id[1].n_best == by_id[1].n_links
    assert all(r.n_a > 0 and r.n_links >= max(r.n_a, r.n_b) for r in rows)
    assert alignment.link_statistics(documents([]), vocabularies).count() == 0


def test_second_pass_takes_the_tokens_of_the_first():
    class Once(alignment.Aligner):
        encoded = 0

        def encode(self, texts):
            self.encoded += len(texts)
            return super().encode(texts)

    aligner = Once(*alignment.read_vocabularies())
    texts = ["made up words, made up twice", None, "", "naïve   words\n", "up twice"]
    first, tokens = alignment._aligned_block(aligner, texts)
    words = aligner.encoded
    moved = [alignment.Encoded(*(alignment._unpacked(alignment._packed(x)) for x in t[:2]), t.valid) for t in tokens]
    second, _ = alignment._aligned_block(aligner, texts[::-1], moved)
    assert aligner.encoded == words > 0
    assert (second.words.links == first.words.links).all() and len(second.words.groups) == words
