"""Fingerprint groups, source differences and ranked search against plain versions.

All texts here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from viewlens.llm import decontamination, ranked_search, simhash, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \t\n ", "x", "É é 日本 🎉 Word word2", "no. 12-b", "long " * 30_000, "x" * 200_000]


def texts(seed, count):
    """Texts of common and rare words in mixed case, near copies and odd ones."""
    rng, rows = random.Random(seed), []
    words = [f"{rng.choice('abcdefghÉß')}{rng.choice('aeiou')}{i}" for i in range(400)]
    while len(rows) < count:
        base = [words[int(rng.random() ** 3 * 400)] for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.choice([1, 1, 1, 6])):
            copy = list(base)
            if rng.random() < 0.6:
                copy[rng.randrange(len(copy))] = "Changed,"
            rows.append(rng.choice([" ", "\n", " - "]).join(copy))
    return rows + ODD


def plain_fingerprint(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """Smallest key that links between values within the radius lead to, for each key."""
    group = {key: key for key in values}
    for a in sorted(values):
        for b in values:
            if (values[a] ^ values[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return group


def test_fingerprint_groups_equal_brute_force(spark):
    rows = [(i * 7, text) for i, text in enumerate(texts(1, 150))]
    got = simhash.similar_documents(spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string"), words=4).collect()
    values = {doc: plain_fingerprint(text, 4) for doc, text in rows}
    group = groups(values, 4)
    expected = {doc: (f"{values[doc]:016x}", group[doc]) for doc in values}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == expected
    assert [(r.fingerprint, r.component_id) for r in got if r.doc_id is None] == [(f"{plain_fingerprint('no id', 4):016x}", None)]
    assert len(got) == len(rows) + 1 and len(set(group.values())) < len(rows) - 20


@pytest.mark.parametrize("group", [2048, 40])
def test_links_between_fingerprints_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)  # 40 cuts large groups into pieces and asks for more parts
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(group)
    values = {rng.getrandbits(20) << rng.choice([0, 44]) for _ in range(150)}  # agree in many bits
    for value in list(values):
        for _ in range(2):
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                value ^= 1 << bit
            values.add(value)
    values = dict(enumerate(values))
    rows = [(doc, int(np.uint64(value).astype(np.int64))) for doc, value in values.items()]
    links = simhash.linked_documents(spark.createDataFrame(rows, "doc_id long, fingerprint long"), 4).collect()
    assert all((values[u] ^ values[v]).bit_count() <= 64 for u, v in links)
    joined = {doc: {doc} for doc in values}
    for u, v in links:
        if joined[u] is not joined[v]:
            joined[u] |= joined[v]
            joined.update(dict.fromkeys(joined[v], joined[u]))
    expected = groups(values, 4)
    assert {doc: min(joined[doc]) for doc in values} == expected
    assert 50 < len(set(expected.values())) < len(values) - 50


def test_equal_parts_keep_every_near_fingerprint():
    rng = random.Random(3)
    for count in (10, 10**8, 10**11):
        masks = simhash.shared_parts(count, 4)
        for _ in range(500):
            change = sum(1 << bit for bit in rng.sample(range(64), 4))
            assert any(change & mask == 0 for mask in masks)
        assert min(mask.bit_count() for mask in masks) >= math.log2(count / simhash.GROUP)


def plain_divergences(rows, min_docs, top):
    """All shares and differences of every term, one by one."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = Counter(LETTERS.findall((text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(found.keys())
    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in holders[lang].items() if n >= min_docs]
        own = {source: c for (of, source), c in counts.items() if of == lang}
        own[None] = sum(own.values(), Counter())
        total = {source: sum(c[t] for t in kept) for source, c in own.items()}
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // (total[s] + len(kept)) for t in kept} for s, c in own.items()}
        differ = lambda p, q: (p - q) ** 2 // q
        for source in own.keys() - {None}:
            mine = share[source]
            pairs = [(other, sum(differ(mine[t], share[other][t]) for t in kept)) for other in own.keys() - {None, source}]
            terms = [(t, differ(mine[t], share[None][t])) for t in kept if own[source][t] and mine[t] > share[None][t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                result += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("held", [500_000, 50])
def test_source_differences_equal_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "TERMS_HELD", held)
    rng = random.Random(4)
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None, ""])) for i, text in enumerate(texts(4, 200))]
    rows += [(900, "only a few words", "one source", "x"), (901, None, "no words", "x"), (902, "?", "no words", "y"), (903, "12", "en", "empty"), *rows[:5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "'clash' AS term", "1 AS count")
    got = source_divergence.divergences(docs, top=20)
    assert sorted(map(tuple, got.collect())) == plain_divergences(rows, 3, 20)
    assert dict(got.dtypes)["value"] == "bigint"
    assert {r.value for r in got.where("lang = 'no words'").collect()} == {0}


def plain_ranking(docs, items, top):
    counts = [(doc, Counter(ALPHANUMERIC.findall((text or "").translate(LOWER)))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = 0
            for term in ALPHANUMERIC.findall((text or "").translate(LOWER)):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * m))
            scores.append((-score, doc))
        result += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top]) if score]
    return sorted(result)


@pytest.mark.parametrize(("postings", "batch", "chars"), [(1_000_000, 64, 4_000_000), (300, 3, 600)])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, postings, batch, chars):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "BATCH", batch)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", chars)
    rows = [(i * 3 % 1000, text) for i, text in enumerate(texts(5, 250))]
    rng = random.Random(5)
    items = [(i, " ".join((rng.choice(rows)[1] or "").split()[:12])) for i in range(40)]
    items += [(50, None), (51, "?"), (52, "neverwritten"), (53, "word WORD Word"), (54, "changed"), (55, "x")]
    docs = spark.createDataFrame([*rows, (None, "word")], "doc_id long, text string").selectExpr("*", "7 AS terms", "'clash' AS score")
    queries = spark.createDataFrame([*items, items[0], (None, "word")], "item_id long, text string")
    got = ranked_search.rank(docs, queries)
    assert sorted(map(tuple, got.collect())) == plain_ranking(rows, items, 20)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    filled = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    results = [simhash.similar_documents(docs), source_divergence.divergences(docs), ranked_search.rank(docs, items), ranked_search.rank(filled, items.limit(0))]
    assert [r.count() for r in results] == [0] * len(results)


def edit_distance_in(text, passage):
    """Fewest edits between a passage and any stretch of a text."""
    text = np.array([ord(c) for c in text])
    costs, steps = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, c in enumerate(passage):
        best = np.minimum(costs[1:] + 1, costs[:-1] + (text != c))
        costs = np.minimum.accumulate(np.append(i + 1, best) - steps) + steps
    return int(costs.min())


@pytest.mark.parametrize("meetings", [2_000_000, 5])
def test_benchmark_leaks_equal_edit_distance(spark, monkeypatch, meetings):
    monkeypatch.setattr(decontamination, "MEETINGS", meetings)
    rng = random.Random(8)
    sentence = lambda chars: " ".join("".join(rng.choices("aeinrst", k=rng.randrange(2, 8))) for _ in range(chars // 4))[:chars].strip()
    items = [(i, sentence(rng.choice([26, 35, 39, 45, 80, 200]))) for i in range(25)]
    rows = []
    for i in range(120):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randrange(0, len(passage) // 8)):
            at = rng.randrange(len(passage))
            passage[at : at + 1] = rng.choice([[], ["x"], [passage[at], "y"]]) if len(passage) > 1 else ["z"]
        rows.append((i, f"{sentence(rng.choice([4, 80]))} {''.join(passage)} {sentence(60)}"))
    parts = decontamination.prepare(items)
    expected = set()
    for doc, text in rows:
        expected |= {(doc, item) for item, part, most in zip(parts.items, parts.texts, parts.edits, strict=True) if edit_distance_in(text, part) <= most}
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert 40 < len(expected) < 119


def test_short_benchmark_items_are_found_with_a_slip(spark):
    item = "Which river flows through Budapest?"
    rows = [(1, f"Q: {item} A: the Danube"), (2, f"Q: {item.replace('flows', 'flws')} A"), (3, "Which river flows through Belgrade?"), (4, "A river")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.edits) for r in found.collect()) == [(1, 0), (2, 1)]
