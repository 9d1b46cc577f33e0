"""Exact and near-duplicates, components and shared lines against brute-force versions."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from portflow.llm import simhash
from portflow.llm.components import connected_components
from portflow.llm.exact_dedup import MAX_CHUNK, cut_ends, exact_duplicates
from portflow.llm.line_dedup import drop_shared_lines
from portflow.llm.simhash import allocate_thresholds, bucket_links, close_links, fingerprint, near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like the operators' own intermediate ones.
CLASHING = ["place", "recipe", "site", "line", "shared_lines", "toxic", "severity"]


def _docs(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    return df.select("*", *(F.lit(c).alias(c) for c in CLASHING))


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))


def test_cut_depends_on_the_text_alone():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 110, 60_000, dtype=np.uint8).tobytes()
    alone = cut_ends(text, np.array([0]), np.array([len(text)]))[0]
    moved, owner = cut_ends(b"xyz" + text, np.array([0, 3]), np.array([3, 3 + len(text)]))
    assert len(alone) > 10 and list(moved[owner == 1] - 3) == list(alone)
    assert list(np.diff(cut_ends(b"a" * (3 * MAX_CHUNK), np.array([0]), np.array([3 * MAX_CHUNK]))[0])) == [MAX_CHUNK] * 2


def test_exact_duplicates(spark):
    rng = random.Random(2)
    long = _words(rng, 40_000)
    texts = ["a", "", None, long, "a", "a ", long, long[:-1] + "!", "é", "é", "a"]
    got = {r["doc_id"]: r for r in exact_duplicates(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), max(same) == i)
        assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_duplicates(_docs(spark, [])).count() == 0


def test_copies_without_an_id_stay(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (3, "b")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in got} == {(None, None, True), (None, 3, False), (3, 3, True)}


def _reference_fingerprint(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "Á B c\td", "a b c a b c a b c d", "A  b\x0bC d e\r\nf"])
def test_fingerprint(text):
    assert fingerprint(text, 3) == _reference_fingerprint(text, 3)


def test_long_texts_are_fingerprinted_in_pieces(monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(simhash, "PIECE", 50)
    for text in (_words(rng, 400), "x" * 300, "x" * 300 + " y", " " * 200, "a b " + "c" * 200 + " d e", _words(rng, 60) + " " * 99):
        for width in (1, 3, 5):
            assert simhash._majority_of_long(text, width)[0] == _reference_fingerprint(text, width)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = _words(rng, 300).split()
    texts = ["", None, "one", "ONE", "two words"]
    for _ in range(40):  # a chain of edits: groups reach further than one link
        base[rng.randrange(len(base))] = _words(rng, 1)
        texts += [" ".join(base), _words(rng, rng.randint(1, 60))]
    prints = [_reference_fingerprint(t or "", 3) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(_docs(spark, texts), 3, 3).collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}
    assert len(set(component)) < len(texts) - 10
    assert near_duplicates(_docs(spark, []), 3, 3).count() == 0


def test_close_links_connect_all_close_pairs(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    values = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for s in seeds for _ in range(20)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        top = {v: v for v in values}
        for _ in range(12):
            for a, b in pairs:
                top[a] = top[b] = min(top[a], top[b])
        return top

    close = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert groups([(a & (2**64 - 1), b & (2**64 - 1)) for a, b in links]) == groups(close)


def test_bucket_links_are_fewer_than_rows():
    prints = np.arange(16, dtype=np.uint64)  # all within 4 bits
    assert len(bucket_links(np.zeros(16, int), prints, np.ones(16, bool), 4)) == 15
    assert bucket_links(np.zeros(16, int), prints, np.zeros(16, bool), 4) == []


@pytest.mark.parametrize("n", [10, 10**6, 10**9])
def test_thresholds_cover_the_radius(n):
    groups = [list(range(0, 20)), list(range(20, 40)), list(range(40, 64))]
    _, chosen = allocate_thresholds(groups, np.full(64, 0.5), n, 3)
    assert sum(t + 1 for t in chosen) == 4 and min(chosen) >= -1


def test_components(spark):
    rng = random.Random(5)
    chain = list(range(100, 160))
    edges = [*zip(chain, chain[1:]), (7, 7), (None, 3), (1, 2), (2, 1), (9, 4), (4, 6), (6, 9)]
    edges += [(1000, x) for x in range(1001, 1100)]
    rng.shuffle(edges)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = dict.fromkeys(chain, 100) | {1: 1, 2: 1, 4: 4, 6: 4, 9: 4} | dict.fromkeys(range(1000, 1100), 1000)
    assert got == want


def test_shared_lines(spark):
    own = [f"own line {i} that nobody else has, long enough to count" for i in range(12)]
    texts = [f"{line}\nfooter\n\nend {i}" for i, line in enumerate(own)]
    sources = [f"s{i}" for i in range(12)]
    texts += ["rare\n" + own[0][:9], "rare", None, "", "footer"]
    sources += ["s0", "s1", "s1", None, "s3"]
    docs = _docs(spark, texts, sources)
    got = {r["doc_id"]: r for r in drop_shared_lines(docs, min_sites=5).collect()}
    assert drop_shared_lines(docs).columns == docs.columns
    assert got[0]["text"] == texts[0]  # the first document keeps the line
    assert [got[i]["text"] for i in range(1, 12)] == [f"{own[i]}\n\nend {i}" for i in range(1, 12)]
    assert [got[i]["text"] for i in range(12, 16)] == texts[12:16]  # too few sites or nothing to cut
    assert got[16]["text"] == ""  # nothing but the line
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in got.values())
    assert drop_shared_lines(_docs(spark, [])).count() == 0


def test_copies_keep_their_text(spark):
    """Equal texts stay whole; a page that adds a line of its own is no copy."""
    text = "the first line of a copied page\nthe second line of it"
    docs = _docs(spark, [text] * 10 + [text + "\nmore"], [f"s{i}" for i in range(11)])
    assert [r["text"] for r in drop_shared_lines(docs).orderBy("doc_id").collect()] == [text] * 10 + ["more"]


@pytest.mark.parametrize("first_words", [200, 6])
def test_long_passage_leaves_short_pages(spark, first_words):
    """A passage makes up most of each page, yet the pages are no copies of the first."""
    passage = _words(random.Random(3), 60)
    own = [_words(random.Random(i), first_words if i == 0 else 6) for i in range(8)]
    docs = _docs(spark, [f"{passage}\n{line}" for line in own], [f"s{i}" for i in range(8)])
    left = [r["text"] for r in drop_shared_lines(docs).orderBy("doc_id").collect()]
    assert left == [f"{passage}\n{own[0]}", *own[1:]]


def test_lines_against_plain_python(spark):
    rng = random.Random(4)
    shared = [f"line {i}" for i in range(30)]
    texts = ["\n".join(rng.choice([*shared, "", " ", f"own {i}"]) for _ in range(rng.randint(0, 12))) for i in range(150)]
    sources = [rng.choice("abcdefgh") for _ in texts]
    rows = [{line for line in text.split("\n") if line.strip(" ")} for text in texts]
    want = []
    for text in texts:
        keep = []
        for line in text.split("\n"):
            holders = [i for i, own in enumerate(rows) if line in own]
            spread = len({sources[i] for i in holders}) >= 5
            if not spread or texts[holders[0]] == text:
                keep.append(line)
        want.append("\n".join(keep))
    assert [r["text"] for r in drop_shared_lines(_docs(spark, texts, sources)).orderBy("doc_id").collect()] == want


def test_very_many_shared_lines(spark):
    """A hundred thousand shared lines in each text take seconds, not hours."""
    directory = "\n".join(f"entry {i}" for i in range(100_000))
    docs = _docs(spark, [f"{directory}\nkept {i}\n{directory}" for i in range(6)], [f"s{i}" for i in range(6)])
    left = [r["text"] for r in drop_shared_lines(docs).orderBy("doc_id").collect()]
    assert left[1:] == [f"kept {i}" for i in range(1, 6)] and len(left[0]) > 2 * len(directory)


def test_threshold_is_exact(spark):
    """Lines on 4, 5 and 30 sites, each several times per site."""
    rows = [(f"line on {n} sites", f"s{s}") for n in (4, 5, 30) for s in range(n) for _ in range(3)]
    texts = [f"{line}\nsomething of its own that is much longer, number {i}" for i, (line, _) in enumerate(rows)]
    out = drop_shared_lines(_docs(spark, texts, [s for _, s in rows]), min_sites=5).collect()
    left = [r["text"].split("\n")[0] for r in out if r["text"].startswith("line")]
    assert sorted(left) == sorted(["line on 4 sites"] * 12 + ["line on 5 sites", "line on 30 sites"])
