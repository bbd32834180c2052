"""Token counts, token files and packing against the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from labflow.llm.encoding import BatchEncoder, read_tokenizer
from labflow.llm.packing import pack_documents, plan_rounds
from labflow.llm.token_counts import count_tokens
from labflow.llm.token_files import read_token_files, with_checksums, write_token_files

# Made up for the test: parts that tokenizers treat in special ways.
PARTS = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", " ", "  ", "\n", "\r\n", "\t", "\x01", "\x1c", "\x85",
         "\xa0", " ", "a", "The", "'s", "é", "ΟΣ", "İ", "12", "3.", "...", ",", ".", "漢字", "😀", "́", "²"]
ROWS = [(3, "The cat, the dog. " * 900), (1, None), (2, ""), (7, "ab\ncd"), (7, "ab\ncd"),
        (None, "no id"), (5, "x  y\n\n z ")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names the operators use themselves.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in ROWS],
                                 "doc_id long, text string, n_tokens int, part string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batches_equal_the_library(name):
    content = read_tokenizer(None, name)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(8000)]
    encoder = BatchEncoder(content)
    ids, ends = encoder.encode(pa.array(texts))
    want = Tokenizer.from_buffer(content).encode_batch(texts, add_special_tokens=False)
    assert [list(ids[a:b]) for a, b in zip(ends, ends[1:])] == [w.ids for w in want]
    assert list(encoder.counts(pa.array(texts))) == [len(w.ids) for w in want]


def test_counts(docs):
    content = read_tokenizer(None, "byte_bpe_50k.json")
    library = Tokenizer.from_buffer(content)
    got = sorted(map(tuple, count_tokens(docs, content).collect()), key=str)
    want = [(i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in ROWS]
    assert got == sorted(want, key=str)
    assert count_tokens(docs.limit(0), content).count() == 0


def test_files_round_trip(spark, docs, tmp_path):
    content = read_tokenizer(None, "word_bpe_49k.json")
    library = Tokenizer.from_buffer(content)
    write_token_files(docs, str(tmp_path / "tokens"), content)
    stored = read_token_files(spark, str(tmp_path / "tokens"))
    sums = {(r.start, r.ids_crc32) for r in with_checksums(stored).collect()}
    start = 0
    rows = sorted(stored.collect(), key=lambda r: r.start)
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (i, text) in zip(rows, ordered, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (i, start, len(ids), ids)
        assert (start, zlib.crc32(np.array(ids, "<u4").tobytes())) in sums
        start += len(ids)


def test_packing_is_gapless_and_tight(docs):
    packed = pack_documents(docs, read_tokenizer(None, "word_bpe_49k.json"), 512).toPandas()
    assert len(packed[packed.doc_id == 7]) == 2 and packed.length.max() == 512
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert list(rows.offset) == [0, *rows.length.cumsum()[:-1]]
        assert rows.length.sum() <= 512
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 512)
    assert pack_documents(docs.limit(0), read_tokenizer(None, "word_bpe_49k.json")).count() == 0


def test_rounds_equal_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 300))]
        gaps: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [g for g in gaps if g >= length]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else 60) - length)
        plan = plan_rounds({n: lengths.count(n) for n in set(lengths)}, 60)
        used = {s for length, rank, each, first, _ in plan for s in [first]}
        counts = {n: lengths.count(n) for n in set(lengths)}
        for length, rank, each, first, _ in plan:
            after = [p[1] for p in plan if p[0] == length and p[1] > rank]
            many = min(after, default=counts[length]) - rank
            used |= set(range(first, first + -(-many // each)))
        assert len(used) == len(gaps)
