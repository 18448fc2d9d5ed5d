"""Deduplication, decontamination and mixing, against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from lapforge.llm import decontamination, exact_copies, line_dedup, mixing, simhash

DOCS = "doc_id long, text string, source string, size string"
# Made-up rows: copies, a repeated row, null ids and texts, clashing extra columns.
ROWS = [
    (1, "a b c", "x", "s"), (2, "a b c", "x", "s"), (2, "a b c", "x", "s"), (None, "a b c", "y", "s"),
    (3, None, "y", None), (4, "", None, "s"), (None, "only here", "y", "s"), (5, "long " * 5000, None, "s"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def test_exact_copies(docs):
    rows = exact_copies.copy_groups(docs).collect()
    assert len(rows) == len(ROWS)
    assert Counter((r.keep_id, r.group_size) for r in rows) == {(2, 4): 4, (4, 2): 2, (None, 1): 1, (5, 1): 1}
    assert sorted(str(r.doc_id) for r in rows if r.kept) == ["2", "4", "5", "None"]
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["2", "4", "5", "None"]
    assert exact_copies.copy_groups(docs.limit(0)).count() == 0


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = ["One", "É two\x0bthree FOUR", *[t for _, t, *_ in ROWS]]
    rows = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.print % (1 << 64) for r in rows} == {i: _fingerprint(t) for i, t in enumerate(texts)}


def test_near_pairs_equal_all_pairs(spark):
    rng = random.Random(2)
    prints = set()
    for _ in range(40):
        center = rng.getrandbits(64)
        for _ in range(6):
            flipped = center
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                flipped ^= 1 << bit
            prints.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    pairs = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    assert {tuple(r) for r in pairs.collect()} == expected


def test_groups_carry_the_smallest_id_reachable(spark):
    # Made-up documents: chains of small changes, so that ends of a chain are linked only through others.
    rng, texts = random.Random(9), []
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = f"w{rng.randrange(10**6)}"
    texts += ["", None, "  ", texts[3]]
    ids = rng.sample(range(1000), len(texts))
    root = dict(zip(ids, ids))
    prints = {i: _fingerprint(t) for i, t in zip(ids, texts)}
    changed = True
    while changed:
        changed = False
        for a in ids:
            near = min(root[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= near < root[a]
            root[a] = min(near, root[a])
    groups = simhash.near_duplicate_groups(spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == root
    assert len(set(root.values())) < len(ids)


def test_one_document_stays_per_near_group(docs):
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "5", "None"]


def _edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _groups(links: list[tuple[str, str]]) -> set[frozenset[str]]:
    group = {x: frozenset([x]) for link in links for x in link}
    for a, b in links:
        joined = group[a] | group[b]
        group.update(dict.fromkeys(joined, joined))
    return set(group.values())


def test_near_lines_group_like_all_pairs(spark):
    rng, lines = random.Random(5), {"one\ttwo  three 4 5 6 7 8 9 10", "one two three 4 5 6 7 8 9 10"}
    for _ in range(50):
        # Few different words, so that segments also match at other places and in unrelated lines.
        base = rng.choices(["a", "b", "é", "😀", "word"], k=rng.randint(5, 50))
        for _ in range(5):
            line = list(base)
            for _ in range(rng.randint(0, 5)):
                at = rng.randrange(len(line) + 1)
                line[at:at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["new"], ["é"]])
            lines.add(" ".join(["<", *line, ">"]))
    docs = spark.createDataFrame(list(enumerate(sorted(lines))), "doc_id long, text string")
    of = {r.of: r.line for r in docs.selectExpr("xxhash64(text) AS of", "text AS line").collect()}
    found = [(of[r[0]], of[r[1]]) for r in line_dedup.near_lines(docs).collect()]

    words = {line: line.split() for line in lines}
    pairs = [(a, b) for a in lines for b in lines if a < b and _edits(words[a], words[b]) <= min(len(words[a]) // 10, len(words[b]) // 10, 3)]
    assert _groups(found) == _groups(pairs)
    assert len(pairs) > 50


def test_shared_segments_are_found_without_moving_lines(spark, capsys):
    keyed = spark.createDataFrame([(1, 7, True), (1, 8, False), (2, 7, False), (2, 8, False), (3, 7, True)], "key long, of long, own boolean")
    shared = line_dedup._shared(keyed)
    assert [tuple(r) for r in shared.collect()] == [(1, 2)]
    capsys.readouterr()
    shared.explain()
    assert "(of#" not in capsys.readouterr().out


def test_repeated_lines_go(spark):
    docs = spark.createDataFrame(
        [(1, "hi\n\nthis line has words enough to be compared with others 1", 0), (2, "new\nhi\n\nthis line has words enough to be compared with others 2", 0), (None, "hi", 0), (3, None, 0)],
        "doc_id long, text string, nth int",
    )
    rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert rows == {1: (docs.first().text, 3, 0), 2: ("new\n", 4, 2), None: ("", 1, 1), 3: (None, 1, 0)}


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)

    def text(n: int) -> str:
        return " ".join(rng.choice("a B É c1 ß".split()) + rng.choice(["", ".", " -"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([2, 4, 5, 6, 9, 13, 13, 14, 30])] + [(0, text(13)), (98, None), (99, "...")]
    rows = [(i, text(rng.randint(0, 60))) for i in range(150)] + [(7, f"X {items[8][1].upper()} y"), (None, None), (None, items[5][1])]
    windows = defaultdict(set)
    for item, t in items:
        words = _words(t)
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    expected = Counter()
    for doc_id, t in rows:
        words, hit, found = _words(t), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if items_here := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        expected[doc_id, len(words), len(hit), tuple(sorted(found)), 0 < len(words) <= 20 * len(hit)] += 1
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, item_ids string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in got) == expected
    assert decontamination.drop_contaminated(docs, benchmark).count() == sum(n for k, n in expected.items() if not k[4])


def test_spans_are_cut_and_an_empty_benchmark_cuts_nothing(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame([(1, f"(Hi, {passage.title()}! bye", 0), (2, None, 0)], "doc_id long, text string, hit_words int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r.text for r in decontamination.cut_spans(docs, benchmark).collect()} == {"(Hi, bye", None}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 2


def test_mix_meets_capped_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), s, "s") for i, s in enumerate(["big"] * 600 + ["mid"] * 150 + ["tiny"] * 12 + [None] * 90)]
    docs = spark.createDataFrame(rows, DOCS)
    words = Counter()
    for _, text, source, _ in rows:
        words[source] += len(text.split())
    weight, total = {"big": 1, "mid": 2, "tiny": 3, None: 1}, sum(words.values())
    capped: dict = {}
    while True:
        free = [s for s in words if s not in capped]
        level = (total - sum(capped.values())) / sum(weight[s] for s in free)
        over = [s for s in free if weight[s] * level > 3 * words[s]]
        if not over:
            break
        capped |= {s: 3 * words[s] for s in over}
    targets = {words[s]: capped.get(s, weight[s] * level) for s in words}
    mix = mixing.mix(docs).collect()
    taken = Counter()
    for r in mix:
        assert r.copies <= 3 and r.target == pytest.approx(targets[r.source_size])
        taken[r.source_size] += r.copies * r.size
    assert all(abs(taken[n] - t) <= 20 for n, t in targets.items())
    assert sorted(map(str, mix)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_mix_passes_over_a_document_longer_than_the_gap(spark):
    # Made-up sources; the first has one document of more than twice its target, and rows that occur twice.
    texts = [("a", "w " * 50_000), *[("a", "w " * (5 + i % 11)) for i in range(2400)], *[(s, "w " * 300) for s in "bc" for _ in range(100)]]
    rows = [(i, text, source, "s") for i, (source, text) in enumerate(texts)]
    rows += rows[1:60]
    taken, targets = Counter(), {}
    for r in mixing.mix(spark.createDataFrame(rows, DOCS)).join(spark.createDataFrame(rows, DOCS).select("doc_id", "source").distinct(), "doc_id").collect():
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    assert 50_000 > 2 * targets["a"]
    assert abs(taken["a"] - targets["a"]) <= 8 and all(abs(taken[s] - targets[s]) <= 150 for s in "bc")


def test_mixed_rows_and_odd_rows(spark, docs):
    copies = {(r.doc_id, r.row_hash): r.copies for r in mixing.mix(docs).collect()}
    rows = mixing.mixed_documents(docs)
    assert rows.columns == [*docs.columns, "copy"] and rows.count() >= sum(copies.values())
    assert mixing.mix(docs.limit(0)).count() == 0
