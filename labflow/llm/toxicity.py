"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents is kept as TF-IDF vectors over the terms
that tell the label (words, and the beginnings of words). Every text is compared
with these examples by exact cosine. The inverted index keeps examples in blocks
and, for each term, the largest weight in each block: blocks are opened in the
order of their best possible cosine, and the search ends when no block can hold
a nearer example. The nearest examples vote with their cosines, and are the
score's evidence. A vote's score is the share of label 1 that examples with such
votes had themselves, so scores read as probabilities.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow.llm.decontamination import words_of
from labflow.llm.encoding import even_batches
from labflow.llm.tables import map_batches, read_table
from labflow.session import materialize

_BLOCK = 64  # examples in one block of the index
_STARTS = (4, 6, 8)  # bytes of a word's beginnings
_OFTEN = (2, 4)  # a beginning this frequent in a text is a term of its own
_DOUBT = 0.5  # cosine's worth of votes that the rate of plain examples has


class TellingTerms(dict):
    """The terms that tell the label, with their inverse document frequency."""

    def __init__(self, idf: dict[bytes, float]):
        super().__init__(idf)
        self.stems = {t.split(b"*")[0] for t in idf}

    def __reduce__(self):
        return TellingTerms, (dict(self),)


def term_counts(words: list[bytes], known: TellingTerms | None = None) -> Counter:
    """How often each term occurs; of ``known`` terms only, if given.

    Terms are words (``word``), beginnings of words (``begi*``), and beginnings
    that occur several times (``begi*2``: at least twice)."""
    counts: Counter = Counter()
    starts: Counter = Counter()
    if known is None:
        counts.update(words)
    else:
        stems = known.stems
        four, six, eight = _STARTS
        distinct = {w for w in set(words) if w in stems or w[:four] in stems
                    or w[:six] in stems or w[:eight] in stems}
        if not distinct:
            return counts
        counts.update(w for w in words if w in distinct)
    for word, many in counts.items():
        for size in _STARTS:
            if len(word) > size:
                starts[word[:size]] += many
    for start, many in starts.items():
        counts[start + b"*"] = many
        for least in _OFTEN:
            if many >= least:
                counts[b"%b*%d" % (start, least)] = many
    return counts if known is None else Counter({t: n for t, n in counts.items() if t in known})


class ExampleIndex:
    """TF-IDF vectors of the examples as a block-max inverted index."""

    def __init__(self, idf: TellingTerms, examples: list[tuple[int, int, int, dict]],
                 neighbours: int):
        """``examples``: id, hash of the text, label and term counts."""
        self.idf, self.neighbours = idf, neighbours
        plain = [label for _, _, label, terms in examples if not terms]
        self.rate = (sum(plain) + 0.5) / (len(plain) + 1.0)  # of examples without terms
        examples = [e for e in examples if e[3]]
        self.ids = [e[0] for e in examples]
        self.texts = np.array([e[1] for e in examples], np.int64)
        self.labels = np.array([e[2] for e in examples], np.float64)
        blocks = -(-len(examples) // _BLOCK)
        lists: dict[bytes, tuple[list, list]] = {t: ([], []) for t in idf}
        for row, (_, _, _, terms) in enumerate(examples):
            for term, weight in self.unit(terms).items():
                lists[term][0].append(row)
                lists[term][1].append(weight)
        self.postings, self.most = {}, {}
        for term, (rows, weights) in lists.items():
            rows, weights = np.array(rows, np.int64), np.array(weights)
            most = np.zeros(blocks)
            np.maximum.at(most, rows // _BLOCK, weights)
            self.postings[term] = rows, weights
            self.most[term] = most
        self.steps, self.shares = [0.0, 1.0], [0.0, 1.0]  # not calibrated yet

    def unit(self, counts: dict[bytes, int]) -> dict[bytes, float]:
        """TF-IDF weights of length 1."""
        weights = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items()}
        size = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / size for t, w in weights.items()}

    def nearest(self, counts: dict[bytes, int], text: int | None,
                k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of largest cosine (above 0), but for those whose
        text has the hash ``text``."""
        same = np.flatnonzero(self.texts == text)
        query = self.unit(counts)
        bounds = sum(w * self.most[t] for t, w in query.items())
        best: list[tuple[float, int]] = []
        order, at, many = np.argsort(-bounds, kind="stable"), 0, 4
        while at < len(order) and bounds[order[at]] > 0 and not (
                len(best) == k and bounds[order[at]] < best[-1][0]):
            opened = np.zeros(len(order), bool)  # each time twice as many blocks
            opened[order[at:at + many]] = True
            cosines = np.zeros(len(order) * _BLOCK)
            for term, weight in query.items():
                rows, weights = self.postings[term]
                part = opened[rows // _BLOCK]
                cosines[rows[part]] += weight * weights[part]
            cosines[same] = 0
            rows = np.flatnonzero(cosines)
            rows = rows[np.argsort(-cosines[rows], kind="stable")[:k]]
            found = [(float(cosines[i]), int(i)) for i in rows]
            best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:k]
            at, many = at + many, 2 * many
        return best

    def vote(self, counts: dict[bytes, int], text: int | None) -> tuple[float, list]:
        """The votes' mean, from 0 to 1, and the examples that voted."""
        near = self.nearest(counts, text, self.neighbours) if counts else []
        votes = sum(c * self.labels[i] for c, i in near)
        return (votes + _DOUBT * self.rate) / (sum(c for c, _ in near) + _DOUBT), near

    def score(self, text: bytes | None, own: int | None) -> tuple[float, list]:
        """The text's calibrated score, and the examples that voted."""
        vote, near = self.vote(term_counts(words_of(text), self.idf), own)
        return float(np.interp(vote, self.steps, self.shares)) if near else self.rate, near


def rising_shares(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean votes, ascending, and the share of label 1 at each, which never falls:
    neighbours whose shares would fall are put together. One doubtful example of
    each label stands at either end."""
    runs: list[list[float]] = []  # examples, sum of votes, sum of labels
    order = np.lexsort((-labels, votes))  # equal votes end in one run
    for vote, label in [(0.0, 0.0), *zip(votes[order], labels[order]), (1.0, 1.0)]:
        runs.append([1, float(vote), float(label)])
        while len(runs) > 1 and (runs[-2][2] * runs[-1][0] >= runs[-1][2] * runs[-2][0]):
            last = runs.pop()
            runs[-1] = [a + b for a, b in zip(runs[-1], last)]
    many, votes, ones = np.array(runs).T
    return votes / many, ones / many


def learn_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   key: str = "doc_id", text: str = "text", most_examples: int = 12_000,
                   most_terms: int = 4096, neighbours: int = 15) -> ExampleIndex:
    """Index ``most_examples`` labelled documents (those whose keys have the
    smallest hashes; all, if there are fewer) over the ``most_terms`` terms that
    tell the label best. Rows of ``labels`` with a null key or label are left
    out; a key labelled more than once counts as 1 if any of its labels is 1."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(most_examples))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    sample = materialize(texts.join(chosen, "key").withColumn("own", F.xxhash64("text")),
                         "labelled-examples")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    ones, zeros = totals.get(1, 0), totals.get(0, 0)
    kind = sample.schema["key"].dataType.simpleString()

    def counted(known=None):
        def count(batches):
            for batch in even_batches(batches, "text"):
                terms = [term_counts(words_of(t), known) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("own"), batch.column("label"),
                     pa.array([list(t.items()) for t in terms], pa.map_(pa.binary(), pa.int32()))],
                    names=["key", "own", "label", "terms"])
        return map_batches(sample, count,
                           f"key {kind}, own bigint, label int, terms map<binary, int>")

    seen = materialize(counted().select("label", F.explode(F.map_keys("terms")).alias("term")).groupBy(
        "term").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")), "term-counts")
    # Likelihood-ratio test: is the term's share among label 1 larger by chance?
    # The more terms there are, the more must speak against chance.
    least = 2 * math.log(seen.count() + 1)
    share = (F.col("a") + F.col("b")) / F.lit(max(1, ones + zeros))

    def surprise(many, total):
        return F.when(many > 0, many * F.log(many / total)).otherwise(0.0)

    gain = 2 * (surprise(F.col("a"), ones * share) + surprise(ones - F.col("a"), ones * (1 - share))
                + surprise(F.col("b"), zeros * share)
                + surprise(zeros - F.col("b"), zeros * (1 - share)))
    telling = (seen.where((F.col("a") > 2) & (F.col("a") * zeros > F.col("b") * ones))
               .select("term", share.alias("share"), gain.alias("gain")).where(F.col("gain") > least)
               .orderBy(F.desc("gain"), "term").limit(most_terms))
    idf = TellingTerms({bytes(r.term): 1 - math.log(r.share) for r in telling.collect()})
    rows = counted(idf).collect()  # at most most_examples rows of known terms
    examples = [(r["key"], r.own, r.label, {bytes(t): n for t, n in r.terms.items()})
                for r in rows]
    index = ExampleIndex(idf, sorted(examples, key=lambda e: e[:3]), neighbours)

    def voted(batches):
        for batch in even_batches(batches, "text"):
            votes = [index.vote(term_counts(words_of(t), idf), own) for t, own in zip(
                batch.column("text").to_pylist(), batch.column("own").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v if near else None for v, near in votes], pa.float64()),
                 batch.column("label")], names=["vote", "label"])

    votes = map_batches(sample, voted, "vote double, label int").where("vote is not null").collect()
    index.steps, index.shares = rising_shares(np.array([r.vote for r in votes], np.float64),
                                              np.array([r.label for r in votes], np.float64))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``evidence`` (the nearest examples with
    their cosine and label) of every row of ``docs``.

    A text that shares no telling term with any example, an empty or a null one
    included, gets the rate of label 1 among such examples. Examples with the
    very same text have no vote, so a document's own label doesn't count. Null and
    repeated keys keep a row each; other columns are not read; an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")
                       ).withColumn("own", F.xxhash64("text"))

    def score(batches):
        for batch in even_batches(batches, "text"):
            scores, evidence = [], []
            for own, content in zip(batch.column("own").to_pylist(),
                                    batch.column("text").to_pylist()):
                value, near = index.score(content, own)
                scores.append(value)
                evidence.append([{"example": index.ids[i], "cosine": c,
                                  "label": int(index.labels[i])} for c, i in near[:3]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores, pa.float64()),
                 pa.array(evidence, pa.list_(pa.struct([
                     ("example", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())])))],
                names=[key, "score", "evidence"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, score, f"`{key}` {kind}, score double, evidence "
                                    "array<struct<example: bigint, cosine: double, label: int>>")


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    index = learn_examples(docs, read_table(spark, folder, "labels").where(~_held_out()))
    return score_toxicity(docs, index).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more.

    Rows with a null or an empty text are scored like any without telling terms;
    all columns and repeated rows are kept as they are.
    """
    index = learn_examples(docs, labels.where(~_held_out()))
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"), index, "row")
    return scored.where(F.col("score") < threshold).select("row.*")
