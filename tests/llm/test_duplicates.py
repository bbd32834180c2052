"""Near-duplicates, repeated passages and benchmark matches by brute force."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from labflow.llm.decontamination import contaminated, match_benchmark, remove_contaminated
from labflow.llm import repeats
from labflow.llm.repeats import remove_repeats, without_repeats
from labflow.llm.simhash import close_pairs, keep_one_per_group, simhash_groups


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(11)
    words = ["Ka", "lo", "mir", "été", "zu", "tan", "9", "so-so"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += texts[:12] + [t + " end" for t in texts[12:30]] + [texts[40][5:90] + texts[41][:200]]
    out = list(enumerate(texts, 5)) + [(1, None), (2, ""), (3, " \n"), (None, texts[0]),
                                       (None, "only here"), (7, texts[2]), (7, texts[50])]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows],
                                 "doc_id long, text string, bucket int, key string").repartition(5)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2 ** 63, 150, dtype=np.uint64)
    near = values ^ (np.uint64(1) << rng.integers(0, 64, 150, dtype=np.uint64))
    values = np.concatenate([values, near, near ^ np.uint64(5)])
    i, j = close_pairs(values, radius)
    want = {(a, b) for a in range(len(values)) for b in range(a)
            if int(values[a] ^ values[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist())) == want


def test_simhash_groups(docs, rows):
    def fingerprint(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:  # labels spread until nothing changes
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2)
                 for p in prints]
    least = {}
    for g, (i, _) in zip(group, rows):
        least[g] = min(least.get(g, 10 ** 9), 10 ** 9 if i is None else i)
    want = [(i, p, least[g] if least[g] < 10 ** 9 else None)
            for g, p, (i, _) in zip(group, prints, rows)]
    got = [(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in simhash_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert keep_one_per_group(docs).count() == len(set(group))
    assert keep_one_per_group(docs).columns == docs.columns
    assert simhash_groups(docs.limit(0)).count() == 0


def without_earlier_strings(rows):
    """What ``remove_repeats`` must give, by looking up every string of 50 bytes."""
    want = []
    place = lambda i: 2 ** 63 if i is None else i
    starts = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            starts[data[k:k + 50]] = min(place(i), starts.get(data[k:k + 50], 2 ** 64))
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            if starts[data[k:k + 50]] < place(i):
                gone[k:k + 50] = True
        want.append((i, len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()),
                     bytes(b for b, g in zip(data, gone) if not g)))
    return want


def test_repeated_passages(docs, rows):
    want = without_earlier_strings(rows)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert without_repeats(docs).columns == docs.columns
    assert without_repeats(docs).where("text like '%�%'").count() == 0
    assert remove_repeats(docs.limit(0)).count() == 0


def test_passage_of_many_documents_is_not_compared_in_one_place(spark, monkeypatch):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefghij klmno", k=n))
    passage = noise(150)
    rows = [(i, noise(90) + passage[i % 3:] + noise(90)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(repeats, "_BUCKET", 40_000)
    monkeypatch.setattr(repeats, "_SENT", 8, raising=False)
    monkeypatch.setattr(repeats, "_CROWD", 150, raising=False)
    whole, groups = repeats._whole_keys, spark.sparkContext.accumulator(0)

    def counted(function):
        def count(table):
            most = max(table.group_by("key").aggregate([("row", "count")])["row_count"].to_pylist())
            if most > 200:  # a seventh of the documents
                groups.add(1)
            return function(table)
        return whole(count)

    monkeypatch.setattr(repeats, "_whole_keys", counted)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted(without_earlier_strings(rows))
    assert groups.value == 0


def test_benchmark_matches(spark, docs, rows):
    tests = [(1, rows[3][1]), (2, "zu TAN"), (2, "zu tan"), (None, "mir mir"), (3, None), (4, "!")]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in tests], "item_id long, text string, n_words int")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, text in rows:
        own, hit, items = words(text), set(), set()
        for item, passage in tests:
            asked = words(passage)
            size = min(13, len(asked))
            for a in range(len(asked) - size + 1 if asked else 0):
                for b in range(len(own) - size + 1):
                    if own[b:b + size] == asked[a:a + size]:
                        hit |= set(range(b, b + size))
                        items |= {item} - {None}
        want.append((i, len(own), len(hit), sorted(items)))
    found = match_benchmark(docs, benchmark)
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == found.where(~contaminated()).count()
    assert match_benchmark(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert match_benchmark(docs.limit(0), benchmark).count() == 0


def test_cuts_leave_whole_characters(spark):
    """Texts made up so that a repeated passage starts and ends inside characters."""
    shared = "x" * 60
    texts = [(1, "乭" + shared + "図"), (2, "幭" + shared + "围 rest �"),
             (3, "other"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts],
                                 "doc_id long, text string, `a b` int")
    got = without_repeats(docs, length=50)
    assert got.columns == docs.columns
    # 乭 and 幭 end alike, 図 and 围 start alike; what is cut in part goes whole.
    assert sorted(map(tuple, got.collect())) == [
        (1, texts[0][1], 7), (2, " rest �", 7), (3, "other", 7), (4, None, 7), (5, "", 7)]
