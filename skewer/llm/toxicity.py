"""Toxicity of documents, by their nearest labelled examples.

A document is a TF-IDF vector over word beginnings that are more common in toxic
examples than in others. Its nearest examples by exact cosine vote on its score,
each with its similarity as weight, and are returned as evidence. Documents
without any such word get the share of toxic ones among examples like them.

The examples are a bounded sample of labelled documents; how common a term is
gets counted over all documents. Labels, language and source of a document
never enter its own score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.text_arrays import Words, text_slices

#: At most so many labelled documents serve as examples.
EXAMPLES = 10_000
#: At most so many terms, those that tell most about the label.
TERMS = 2_048
#: Least evidence (log-likelihood ratio) that a term is more common in toxic examples.
EVIDENCE = 20.0
#: A term is a word's first 4, 5, 6 or 8 bytes, or a shorter word as a whole.
WIDTHS = (4, 5, 6, 8)
NEIGHBOURS = 15
#: Examples in a block of the index.
BLOCK = 1_024
#: Weight of the overall share of toxic examples in each vote.
PRIOR_WEIGHT = 0.2

#: Bytes between words: all but ASCII letters, digits and parts of other letters.
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def term_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and code of every term occurrence; a code packs up to eight bytes."""
    words = Words(texts, _APART)
    size = words.end - words.start
    padded = np.concatenate((words.buf, np.zeros(8, np.uint8)))
    code = np.zeros(len(size), np.uint64)
    docs, codes = [], []
    for width in range(1, 9):
        code = code | padded[words.start + width - 1].astype(np.uint64) << np.uint64(8 * width - 8)
        has = size >= width if width in WIDTHS else size == width if width < WIDTHS[0] else None
        if has is not None:
            docs.append(words.doc[has])
            codes.append(code[has])
    return np.concatenate(docs), np.concatenate(codes)


class Vocabulary:
    """Finds the chosen terms among many codes; most are ruled out by one look-up."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.sort(codes)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes):
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def occurrences(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term number and count of every chosen term that occurs."""
        docs, codes = term_codes(texts)
        if not len(self.codes):
            return docs[:0], docs[:0], docs[:0]
        hit = self.maybe[self._slot(codes)]
        docs, codes = docs[hit], codes[hit]
        term = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[term] == codes
        pair, count = np.unique(docs[found] * len(self.codes) + term[found], return_counts=True)
        return pair // len(self.codes), pair % len(self.codes), count


class Examples:
    """Block-max inverted index of labelled examples.

    Each term's postings are cut into blocks of examples, with the highest
    weight of each block. A query looks at blocks in the order of the best
    score possible in them and stops when no block can change its neighbours.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, occurrences, idf: np.ndarray):
        doc, term, count = occurrences
        self.ids, self.labels, self.idf = ids, labels, idf
        weight = _unit(doc, (1 + np.log(count)) * idf[term], len(ids))
        blank = np.bincount(doc, minlength=len(ids)) == 0
        self.share = (labels.sum() + 1) / (len(labels) + 2)
        self.blank_share = (labels[blank].sum() + self.share) / (blank.sum() + 1)
        self.blocks = -(-len(ids) // BLOCK) or 1
        key = term * self.blocks + doc // BLOCK
        order = np.lexsort((doc, key))
        self.doc, self.weight = doc[order], weight[order]
        self.begin = np.searchsorted(key[order], np.arange(len(idf) * self.blocks + 1))
        self.highest = np.zeros(len(idf) * self.blocks)
        np.maximum.at(self.highest, key, weight)
        self.highest = self.highest.reshape(len(idf), self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, ties to the earlier example."""
        bound = weights @ self.highest[terms]
        near, cosine = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(near) == NEIGHBOURS and bound[block] < cosine[-1] - 1e-12):
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                at = slice(*self.begin[term * self.blocks + block:][:2])
                scores[self.doc[at] - block * BLOCK] += weight * self.weight[at]
            hit = np.flatnonzero(scores)
            near = np.concatenate((near, hit + block * BLOCK))
            cosine = np.concatenate((cosine, scores[hit]))
            best = np.lexsort((near, -cosine.round(12)))[:NEIGHBOURS]
            near, cosine = near[best], cosine[best]
        return near, cosine

    def score(self, vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, list]:
        """Score of each text and the ids of up to three nearest examples."""
        doc, term, count = vocabulary.occurrences(texts)
        weight = _unit(doc, (1 + np.log(count)) * self.idf[term], len(texts))
        scores = np.full(len(texts), self.blank_share)
        evidence = [[] for _ in texts]
        edges = np.searchsorted(doc, np.arange(len(texts) + 1))
        for i in np.unique(doc):
            at = slice(edges[i], edges[i + 1])
            near, cosine = self.nearest(term[at], weight[at])
            votes = cosine @ self.labels[near] + PRIOR_WEIGHT * self.share
            scores[i] = votes / (cosine.sum() + PRIOR_WEIGHT)
            evidence[i] = self.ids[near[:3]].tolist()
        return scores, evidence


def _unit(doc: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Scale each document's weights to a vector of length one."""
    return weight / np.sqrt(np.bincount(doc, weight ** 2, n))[doc]


def _choose_terms(examples: DataFrame) -> np.ndarray:
    """Codes of the terms that tell most clearly of a toxic document."""

    def count(batches):
        for batch, texts in text_slices(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            doc, code = term_codes(texts)
            order = np.lexsort((doc, code))
            doc, code = doc[order], code[order]
            new = np.ones(len(code), bool)
            new[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
            codes, at, n = np.unique(code[new], return_index=True, return_counts=True)
            bad = np.add.reduceat(toxic[doc[new]], at) if len(at) else at
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), pa.array(n, pa.int64()), pa.array(bad, pa.int64())],
                ["code", "n", "bad"])

    totals = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < totals[1] < totals[0]:
        return np.zeros(0, np.uint64)
    share = totals[1] / totals[0]
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0)
    n, bad = F.col("n"), F.col("bad")
    evidence = 2 * (part(bad, n * share) + part(n - bad, n * (1 - share)))
    chosen = (examples.select("toxic", "text").mapInArrow(count, "code long, n long, bad long")
              .groupBy("code").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
              .withColumn("evidence", evidence)
              .where((F.col("evidence") >= EVIDENCE) & (bad > n * share))
              .orderBy(F.desc("evidence"), "code").limit(TERMS).select("code").toPandas())
    return chosen["code"].to_numpy(np.int64).view(np.uint64)


def _one_of_each(examples: DataFrame) -> DataFrame:
    """Keep one example of most groups of copies, whose chance words would look telling.

    Texts that agree in the smallest hash of their five-word windows count as copies.
    """

    def run(batches):
        for batch, texts in text_slices(batches):
            words = Words(texts)
            at, hashes = words.shingles(5)
            least = np.full(len(texts), np.iinfo(np.uint64).max)
            np.minimum.at(least, words.doc[at], hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(least.view(np.int64))], ["doc_id", "sketch"])

    first = (examples.select("doc_id", "text").mapInArrow(run, "doc_id long, sketch long")
             .groupBy(F.when(F.col("sketch") == -1, F.col("doc_id")), "sketch")
             .agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    return examples.join(F.broadcast(first), "doc_id", "left_semi")  # a row for each example at most


def _document_counts(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """In how many of all documents each term occurs, with the number of documents at the end."""
    size = len(vocabulary.codes)

    def count(batches):
        total = np.zeros(size + 1, np.int64)
        for _, texts in text_slices(batches):
            total[:size] += np.bincount(vocabulary.occurrences(texts)[1], minlength=size)
            total[size] += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)],
                                         ["term", "n"])

    counted = (docs.select("text").mapInArrow(count, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(size + 1, np.int64)
    out[counted["term"]] = counted["n"]
    return out


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[Vocabulary, Examples]:
    """Build the example index from at most ``examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other rows take no part.
    """
    sample = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    rows = _one_of_each(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    vocabulary = Vocabulary(_choose_terms(rows))
    counts = _document_counts(docs, vocabulary)

    def vectors(batches):
        for batch, texts in text_slices(batches):
            doc, term, count = vocabulary.occurrences(texts)
            edges = np.searchsorted(doc, np.arange(len(texts) + 1))
            split = lambda x: pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                                       pa.array(x, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), split(term), split(count)],
                ["doc_id", "toxic", "terms", "counts"])

    table = rows.mapInArrow(vectors, "doc_id long, toxic long, terms array<long>, counts array<long>"
                            ).toPandas().sort_values("doc_id", kind="stable")
    doc = np.repeat(np.arange(len(table)), table["terms"].map(len).astype(int))
    flat = lambda column: np.concatenate([np.zeros(0, np.int64), *table[column]]).astype(np.int64)
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1
    return vocabulary, Examples(table["doc_id"].to_numpy(), table["toxic"].to_numpy(float),
                                (doc, flat("terms"), flat("counts")), idf)


def score_documents(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``score`` between 0 and 1 and ``evidence`` (example ids) of every row.

    Null and empty texts are scored as texts without terms. Repeated rows are
    each scored; other columns of ``docs`` play no part.
    """
    vocabulary, index = fit(docs, labels, examples)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, index))

    def run(batches):
        vocabulary, index = shared.value
        for batch, texts in text_slices(batches):
            scores, evidence = index.score(vocabulary, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, evidence array<long>")
