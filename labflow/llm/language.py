"""Language of whole texts, by unigram pieces with all segmentations summed.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm sums the
probability of all of them, and a text's likelihood in a language is the
product over its words. The piece probabilities are learned by expectation
maximisation from the word counts of labelled documents.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from labflow.llm.decontamination import words_of
from labflow.llm.encoding import even_batches, worker_cache
from labflow.llm.tables import map_batches, read_table
from labflow.session import materialize

_REMEMBERED = 1_000_000  # words whose likelihoods one worker keeps
_UNSEEN = 1e-9  # probability of a character that no piece covers
_WORD_START = "▁"  # stands before a word in the vocabulary's pieces
_SHORT = 30  # characters of a word whose probability a double holds for certain
_STRETCH = 1000  # characters of a word that are segmented together


def vocabulary_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """The text pieces of a public vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = [model.id_to_piece(i).lower() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return sorted(set(pieces))


class PieceModel:
    """Piece probabilities by language: ``rates`` has a row for each piece, one
    for characters without a piece, and a last one of zeros."""

    def __init__(self, pieces: list[str], languages: list[str], rates: np.ndarray):
        self.languages = languages
        self.number = {p: i for i, p in enumerate(pieces)}
        self.rates = np.vstack([rates, np.full(len(languages), _UNSEEN), np.zeros(len(languages))])
        self.longest = max(map(len, pieces))

    def _lattice(self, words: list[str]) -> np.ndarray:
        """[word, end, length - 1]: number of the piece that ends there. All
        ``words`` have the same length."""
        none, unseen, get = len(self.rates) - 1, len(self.rates) - 2, self.number.get
        size = len(words[0])
        width = min(size, self.longest)
        found = np.full((len(words), size, width), none, np.int32)
        for row, word in enumerate(words):
            for end in range(1, size + 1):
                for length in range(1, min(end, width) + 1):
                    piece = get(word[end - length:end], unseen if length == 1 else none)
                    if piece != none:
                        found[row, end - 1, length - 1] = piece
        return found

    def _forward(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed probability of all segmentations up to each end, [end, word,
        language], and the logarithm of the scale of the last sums. Only words
        longer than ``_SHORT`` need a scale to stay within the range of doubles."""
        many, size, width = lattice.shape
        sums = np.zeros((size + 1, many, len(self.languages)))
        sums[0] = 1
        logs = np.zeros(sums.shape[1:])
        for end in range(1, size + 1):
            for length in range(1, min(end, width) + 1):
                sums[end] += sums[end - length] * self.rates[lattice[:, end - 1, length - 1]]
            if size > _SHORT and end % 8 == 0:
                scale = sums[end].copy()
                sums[max(0, end - width):end + 1] /= scale
                logs += np.log(scale)
        return sums, logs

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """[word, language]: natural logarithm of the probability of each word.
        Words longer than ``_STRETCH`` are cut, and each stretch is segmented alone."""
        result = np.zeros((len(words), len(self.languages)))
        parts, owner = _stretches(words, _STRETCH)
        for rows in _by_length(parts):
            sums, logs = self._forward(self._lattice([parts[i] for i in rows]))
            np.add.at(result, owner[rows], np.log(sums[-1]) + logs)
        return result

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of every piece, by language, for words that
        occur ``counts`` [word, language] times (forward-backward). Words longer
        than ``_SHORT``, as in scripts without spaces, are learned in stretches."""
        used = np.zeros_like(self.rates)
        parts, owner = _stretches(words, _SHORT)
        for rows in _by_length(parts):
            lattice = self._lattice([parts[i] for i in rows])
            many, size, width = lattice.shape
            ahead, _ = self._forward(lattice)
            behind = np.zeros_like(ahead)
            behind[size] = 1
            weight = counts[owner[rows]] / ahead[size]
            for end in range(size, 0, -1):
                for length in range(1, min(end, width) + 1):
                    piece = lattice[:, end - 1, length - 1]
                    path = behind[end] * self.rates[piece]
                    np.add.at(used, piece, ahead[end - length] * path * weight)
                    behind[end - length] += path
        return used[:-2]


def _stretches(words: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The words with their start marks, cut after every ``most`` characters, and
    the word that each stretch belongs to."""
    parts, owner = [], []
    for i, word in enumerate(words):
        word = _WORD_START + word
        for at in range(0, len(word), most):
            parts.append(word[at:at + most])
            owner.append(i)
    return parts, np.array(owner, np.int64)


def _by_length(words: list[str], most: int = 20_000):
    """Positions of words of equal length, few enough to be worked on together."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for size, rows in sorted(groups.items()):
        step = max(1, most * 8 // (size + 1))
        for at in range(0, len(rows), step):
            yield np.array(rows[at:at + step])


def _letters(word: bytes) -> str:
    """The word in lower case, or an empty text if it has no letter."""
    text = word.decode("utf-8", "ignore").lower()
    return text if any(map(str.isalpha, text)) else ""


def learn_languages(docs: DataFrame, pieces: list[str], language: str = "lang",
                    text: str = "text", most_documents: int = 500, rounds: int = 2) -> PieceModel:
    """Learn piece probabilities from about ``most_documents`` documents of each
    language (all, if there are fewer; chosen by the texts' hashes). Rows with a
    null language or text are left out."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("lang"), F.col(text).alias("text"))
    found = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(found) or ["und"]
    share = F.create_map(*[F.lit(x) for n in languages
                           for x in (n, min(1.0, most_documents / found.get(n, 1)))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")]
                            * (1 << 20)).select("lang", F.col("text").cast("binary").alias("text"))

    def split(batches):
        for batch in even_batches(batches, "text", 1 << 20):
            words = [[w for w in map(_letters, words_of(t)) if w]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(
                words, pa.list_(pa.string()))], names=["lang", "words"])

    words = map_batches(chosen, split, "lang string, words array<string>").select(
        "lang", F.explode("words").alias("word"))
    counted = materialize(words.groupBy("word").agg(*[
        F.sum((F.col("lang") == n).cast("int")).alias(f"n{i}") for i, n in enumerate(languages)])
        .repartition(docs.sparkSession.sparkContext.defaultParallelism), "word-counts")
    model = PieceModel(pieces, languages, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    for _ in range(rounds):
        model = _better(counted, model, pieces)
    return model


def _better(counted: DataFrame, model: PieceModel, pieces: list[str]) -> PieceModel:
    """One round of expectation maximisation over the distributed word counts."""
    columns = range(len(model.languages))

    def expect(batches):
        used = np.zeros((len(pieces), len(columns)))
        for batch in batches:
            counts = np.stack([batch.column(f"n{i}").to_numpy() for i in columns], axis=1)
            used += model.expected(batch.column("word").to_pylist(), counts)
        rows = np.flatnonzero(used.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.astype(np.int32)), pa.array(used[rows].tolist(), pa.list_(pa.float64()))],
            names=["piece", "used"])

    sums = map_batches(counted, expect, "piece int, used array<double>").groupBy("piece").agg(
        *[F.sum(F.col("used")[i]).alias(f"u{i}") for i in columns])
    used = np.full((len(pieces), len(columns)), 0.01)  # a piece's count, were it never seen
    for row in sums.collect():  # one row per piece of the vocabulary at most
        used[row[0]] += row[1:]
    return PieceModel(pieces, model.languages, used / used.sum(axis=0))


def identify_language(docs: DataFrame, model: PieceModel, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (the language's probability among
    those learned) of every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0; ties go to
    the first language by name. Null and repeated keys keep a row each; other
    columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    names = np.array([*model.languages, "und"], object)

    def identify(batches):
        memory = worker_cache(("word likelihoods", tuple(model.languages), model.rates.tobytes()),
                              lambda: {"number": {}, "scores": np.zeros((0, len(names)))})
        for batch in even_batches(batches, "text", 2 << 20):
            if len(memory["number"]) > _REMEMBERED:
                memory.update(number={}, scores=np.zeros((0, len(names))))
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
            coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
            distinct, number = coded.dictionary.to_pylist(), memory["number"]
            if new := [w for w in distinct if w not in number]:
                letters = [_letters(w) for w in new]
                real = np.array([bool(x) for x in letters])
                scores = np.zeros((len(new), len(names)))  # last column: has letters
                scores[real, :-1] = model.log_likelihoods([x for x in letters if x])
                scores[real, -1] = 1
                number.update(zip(new, range(len(number), len(number) + len(new))))
                memory["scores"] = np.concatenate([memory["scores"], scores])
            own = memory["scores"][[number[w] for w in distinct]].reshape(-1, len(names))
            places = coded.indices.to_numpy(zero_copy_only=False)
            sums = np.zeros((len(words), len(names)))
            for row, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                sums[row] = own[places[a:b]].sum(axis=0)
            known = sums[:, -1] > 0
            best = np.where(known, sums[:, :-1].argmax(axis=1), len(names) - 1)
            odds = np.exp(sums[:, :-1] - sums[:, :-1].max(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names[best], pa.string()),
                 pa.array(np.where(known, 1 / odds.sum(axis=1), 0.0))],
                names=[key, "lang_pred", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, identify, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str,
                       tokenizers: str | None = None) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out), vocabulary_pieces(tokenizers))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
