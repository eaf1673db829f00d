"""Toxicity scores from a lexicon that also catches misspelled and inflected terms.

The lexicon is a trie of word stems learned from labelled documents.  A Levenshtein automaton for
each new word is run over the trie, so a word matches a stem if it starts with the stem or with
something one edit away.  Misspelled terms are rare, so what one counts follows from how often toxic
text uses the term and how often clean text holds new words like it by chance; beginnings of ordinary
words don't count.  The text around a match tells whether the term is quoted or used.
"""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.texts import read_documents
from coverlake.session import materialize

# Labelled documents that the lexicon is fitted on: those with the smallest hashed ids.
LABELLED_DOCUMENTS = 8_000
LEAST_STEM, LONGEST_STEM = 4, 12
# Stems shorter than this match exactly only, since one edit makes other words of them.
LEAST_MISSPELLED = 5
# The share of a term's uses that is taken to be misspelled.
MISSPELLED_SHARE = 0.1
# A stem's uses in toxic text must outnumber those in clean text by this natural logarithm.
LEAST_WEIGHT = 2.0
# Natural logarithm of the odds against a stem's spread over toxic documents being chance.
LEAST_SURPRISE = 14.0
# A document is called toxic from this score.
TOXIC_FROM = 0.7
# What a quoted term counts, as a share of the same term in running text.
QUOTED_SHARE = 0.4
CONTEXT_WORDS = 10
# Words whose verdict a task remembers.
REMEMBERED_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")
# Two runs of letters with one digit or symbol between them, such as "m0ron".
_DISGUISED = re.compile(r"(?<![^\W\d_])(?=([^\W\d_]+(?:[\d_]|[^\w\s])[^\W\d_]+))")
_QUOTE = re.compile('["“”„«»]')


@dataclass
class Node:
    stem: str | None = None
    next: dict[str, Node] = field(default_factory=dict)


def _trie(stems: list[str]) -> Node:
    root = Node()
    for stem in stems:
        node = root
        for letter in stem:
            node = node.next.setdefault(letter, Node())
        node.stem = stem
    return root


def _shorter(head: str) -> tuple[str, ...]:
    """The text without one of its first five letters."""
    return head[1:], head[:1] + head[2:], head[:2] + head[3:], head[:3] + head[4:], head[:4]


@dataclass
class Lexicon:
    """Stems with the log of how much more often toxic documents use them, and what else a score needs.

    Toxic documents use lexicon terms at some rate per word, clean ones at a lower rate.  The log odds
    of a document are ``prior``, plus the weight of each term, less ``per_word`` for every word.
    A misspelled term weighs what ``near`` holds for its stem, or else ``misspelled``; it isn't one if
    it starts as an ``ordinary`` word does.
    """

    stems: dict[str, float]
    misspelled: float = 0.0
    prior: float = -20.0
    per_word: float = 0.0
    near: dict[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self.trie = _trie(list(self.stems))
        weights = {s: self.near.get(s, self.misspelled) for s in self.stems if len(s) >= LEAST_MISSPELLED}
        self.near_weights = {s: weight for s, weight in weights.items() if weight}
        by_head: dict[str, list[str]] = {}
        for stem in self.near_weights:
            for head in set(_shorter(stem[:5])):
                by_head.setdefault(head, []).append(stem)
        # A word one edit from a stem shares a head with it, so it meets the few stems that do.
        self.near_tries = {head: _trie(stems) for head, stems in by_head.items()}
        self.known: dict[str, tuple[tuple[str, int, int, int], ...]] = {}
        self.found: set[str] = set()  # pieces with terms

    def nearest(self, word: str) -> tuple[str, int, str] | None:
        """The stem that ``word`` starts with, or else one that it starts with but for one edit, the edits, and that start.

        The automaton's state is a pair of bit sets: the lengths of the word's beginnings that the
        letters read so far can stand for with no edit, and with one at most.
        """
        node = self.trie
        for letter in word:
            node = node.next.get(letter)
            if node is None:
                break
            if node.stem:
                return node.stem, 0, node.stem
        heads = [h for h in _shorter(word[:5]) if h in self.near_tries]
        if not heads:
            return None
        places = {letter: sum(2 << i for i, x in enumerate(word) if x == letter) for letter in set(word)}
        limit = (2 << len(word)) - 1
        found, todo = [], [(self.near_tries[h], 1, 3) for h in set(heads)]
        while todo:
            node, exact, near = todo.pop()
            if node.stem:
                start = word[:near.bit_length() - 1]
                if start not in self.ordinary:
                    found.append((-self.near_weights[node.stem], node.stem, start))
            for letter, below in node.next.items():
                here = places.get(letter, 0)
                exactly = exact << 1 & here
                nearly = (near << 1 & here | exact | exact << 1 | exactly << 1) & limit
                if nearly:
                    todo.append((below, exactly, nearly))
        if not found:
            return None
        _, stem, start = min(found)
        return stem, 1, start

    def match(self, word: str) -> tuple[str, int] | None:
        """The stem of ``nearest`` and the edits."""
        found = self.nearest(word)
        return found and found[:2]

    def terms(self, piece: str) -> tuple[tuple[str, int, int, int], ...]:
        """Stem, edits, start and end of every lexicon term in a piece of text without white space."""
        return tuple((stem, edits, start, end) for stem, edits, _, start, end in self.spelled_terms(piece))

    def spelled_terms(self, piece: str) -> list[tuple[str, int, str, int, int]]:
        """``terms``, each with the letters that stand for its stem.

        A digit or symbol between letters is tried as a part of the word where the letters alone are no term.
        """
        found = [(*term, m.start(), m.end()) for m in _WORD.finditer(piece) if (term := self.nearest(m[0]))]
        if self.near_weights and not piece.strip(string.punctuation).isalpha():
            for m in _DISGUISED.finditer(piece):
                term = self.nearest(m[1])
                if term and term[1] and all(end <= m.start(1) or start >= m.end(1) for *_, start, end in found):
                    found.append((*term, m.start(1), m.end(1)))
        return found

    def hits(self, text: str | None) -> tuple[int, list[tuple[str, int, bool]]]:
        """Number of words, and for every lexicon term its stem, its edits, and whether it is quoted."""
        pieces = (text or "").lower().split()
        different = set(pieces)
        new = {x: self.terms(x) for x in different.difference(self.known)}
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(new)
        self.found.update(x for x, terms in new.items() if terms)
        with_terms = {x: self.known.get(x) or self.terms(x) for x in different & self.found}
        if not with_terms:
            return len(pieces), []
        return len(pieces), [
            (stem, edits, _quoted(" ".join([*pieces[max(0, i - CONTEXT_WORDS):i], x[:start]]), " ".join([x[end:], *pieces[i + 1:i + 1 + CONTEXT_WORDS]])))
            for i, x in enumerate(pieces) if x in with_terms for stem, edits, start, end in with_terms[x]]

    def score(self, text: str | None) -> float:
        words, hits = self.hits(text)
        odds = self.prior - self.per_word * words
        for stem, edits, quoted in hits:
            odds += (self.near_weights if edits else self.stems)[stem] * (QUOTED_SHARE if quoted else 1)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


_last: list[Lexicon] = []


def _warm(lexicon: Lexicon) -> Lexicon:
    """The equal lexicon that an earlier task of this process used, with the words it remembers."""
    if lexicon not in _last:
        _last[:] = [lexicon]
    return _last[0]


def _quoted(before: str, after: str) -> bool:
    """Whether a quotation that opens shortly before a term closes shortly after it."""
    return len(_QUOTE.findall(before)) % 2 == 1 and bool(_QUOTE.search(after))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per beginning of a word: the documents with it and its uses, in toxic and in clean documents."""
    documents, uses = (Counter(), Counter()), (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            stems = Counter()
            for word, n in Counter(_WORD.findall((text or "").lower())).items():
                for size in range(LEAST_STEM, min(len(word), LONGEST_STEM) + 1):
                    stems[word[:size]] += n
            uses[toxic].update(stems)
            documents[toxic].update(stems.keys())
    stems = list(uses[0].keys() | uses[1].keys())
    yield pa.record_batch({"stem": pa.array(stems, pa.string())} | {
        name: pa.array([of[s] for s in stems], pa.int64())
        for name, of in (("toxic_docs", documents[1]), ("clean_docs", documents[0]), ("toxic", uses[1]), ("clean", uses[0]))})


def _log_ratio(toxic: int, clean: int, toxic_words: int, clean_words: int) -> float:
    return math.log((toxic + 0.5) / (toxic_words + 1)) - math.log((clean + 0.5) / (clean_words + 1))


def choose_stems(counts: list[tuple[str, int, int]], toxic_words: int, clean_words: int) -> dict[str, float]:
    """Weights of the stems that tell toxic text from clean text best; of nested stems one is taken."""
    weighed = [(s, toxic, _log_ratio(toxic, clean, toxic_words, clean_words)) for s, toxic, clean in counts]
    chosen: dict[str, float] = {}
    for stem, _, weight in sorted(weighed, key=lambda x: (-x[1] * x[2], -len(x[0]), x[0])):
        if weight >= LEAST_WEIGHT and not any(stem.startswith(s) or s.startswith(stem) for s in chosen):
            chosen[stem] = weight
    return chosen


def _misspelled_weight(toxic: int, clean: int, chance: int, toxic_words: int, clean_words: int) -> float:
    """What a misspelling counts of a stem with these uses, if clean text holds so many new words like it; 0 if that tells little."""
    by_chance = (chance + 0.5) / (clean_words + 1)
    weight = (math.log(MISSPELLED_SHARE * toxic / (toxic_words + 1) + by_chance)
              - math.log(MISSPELLED_SHARE * clean / (clean_words + 1) + by_chance))
    return weight if weight >= LEAST_WEIGHT else 0.0


def weigh_misspelled(uses: dict[str, tuple[int, int]], terms: list[tuple[str, int, str, int, int]],
                     toxic_words: int, clean_words: int) -> tuple[dict[str, float], frozenset[str]]:
    """What a misspelling of each stem counts, and the beginnings of ordinary words that look like one.

    ``uses`` holds each stem's uses in toxic and in clean text; ``terms`` stem, edits, the letters that stand
    for the stem, and their uses.  Beginnings that clean text holds just once tell how often it holds new ones.
    """
    near = [(stem, start, toxic, clean) for stem, edits, start, toxic, clean in terms if edits and clean]
    ordinary = frozenset(start for _, start, toxic, clean in near if _log_ratio(toxic, clean, toxic_words, clean_words) < LEAST_WEIGHT)
    once = Counter(stem for stem, _, _, clean in near if clean == 1)
    return {stem: _misspelled_weight(*n, once[stem], toxic_words, clean_words) for stem, n in uses.items()}, ordinary


def fit_lexicon(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> Lexicon:
    """Learn stems and weights from at most ``most`` labelled documents, taken by hashed id.

    ``labels`` holds doc_id and toxic (0 or 1); of a document with several labels the highest counts.
    Without both toxic and clean documents the lexicon is empty and every score is about 0.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = materialize(docs.sparkSession, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"toxic": batch.column("toxic").cast(pa.int32()),
                                   "words": pa.array([len((x or "").split()) for x in batch.column("text").to_pylist()], pa.int64())})

    def count_terms(lexicon: Lexicon) -> list[tuple[str, int, str, int, int]]:
        """Uses in toxic and in clean text by stem, edits and the letters that stand for the stem."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            uses = (Counter(), Counter())
            for batch in batches:
                for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                    for piece, n in Counter((text or "").lower().split()).items():
                        for *term, _, _ in lexicon.spelled_terms(piece):
                            uses[toxic][tuple(term)] += n
            terms = list(uses[0].keys() | uses[1].keys())
            yield pa.record_batch({
                "stem": pa.array([x[0] for x in terms], pa.string()), "edits": pa.array([x[1] for x in terms], pa.int32()),
                "start": pa.array([x[2] for x in terms], pa.string()),
                "toxic": pa.array([uses[1][x] for x in terms], pa.int64()), "clean": pa.array([uses[0][x] for x in terms], pa.int64())})

        rows = sample.mapInArrow(count, "stem string, edits int, start string, toxic long, clean long").groupBy("stem", "edits", "start")
        return [tuple(x) for x in rows.agg(F.sum("toxic"), F.sum("clean")).collect()]

    kinds = sample.mapInArrow(count_words, "toxic int, words long").groupBy("toxic").agg(F.count("*"), F.sum("words")).collect()
    documents, words = ({kind: row[i] for kind, *row in kinds} for i in range(2))
    if len(documents) < 2:
        return Lexicon({})
    # Chance hardly spreads a stem over toxic documents this unevenly, even among a million stems.
    expected = (F.col("clean_docs") + 0.5) * documents[1] / documents[0]
    surprise = F.col("toxic_docs") * F.log(F.col("toxic_docs") / expected) - F.col("toxic_docs") + expected
    names = ("toxic_docs", "clean_docs", "toxic", "clean")
    counts = (sample.mapInArrow(_count_stems, "stem string, " + ", ".join(f"{x} long" for x in names)).groupBy("stem")
              .agg(*(F.sum(x).alias(x) for x in names))
              .where((F.col("toxic_docs") > expected) & (surprise >= LEAST_SURPRISE)).select("stem", "toxic", "clean").collect())
    stems = choose_stems([tuple(x) for x in counts], words[1], words[0])
    stem_uses = {s: (toxic, clean) for s, toxic, clean in counts if s in stems}
    # Only stems whose misspellings would count if no other word were like them are compared with all words.
    terms = count_terms(Lexicon(stems, near={s: _misspelled_weight(*n, 0, words[1], words[0]) for s, n in stem_uses.items()}))
    near, ordinary = weigh_misspelled(stem_uses, terms, words[1], words[0])
    toxic, clean = (sum(x[i] for x in terms if not x[1]) for i in (3, 4))
    return Lexicon(stems, prior=math.log(documents[1] / documents[0]), near=near, ordinary=ordinary,
                   per_word=max(0.0, toxic / max(words[1], 1) - clean / max(words[0], 1)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, over its whole text.

    A null or empty text gets the score of a text without lexicon terms.  Other columns are
    ignored, and repeated rows give repeated results.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm = _warm(lexicon)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                   "score": pa.array([warm.score(x) for x in batch.column("text").to_pylist()], pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_clean(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``TOXIC_FROM``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm = _warm(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([warm.score(x) < TOXIC_FROM for x in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learnable(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out(F.col("doc_id")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document, learned from the labels of documents that aren't held out."""
    return score_toxicity(docs, fit_lexicon(docs, learnable(labels))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``, learning from its labels."""
    return toxicity_scores(read_documents(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet")))
