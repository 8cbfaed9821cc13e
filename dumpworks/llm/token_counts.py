"""Count the tokens of every document under a unigram tokenizer.

The best split of a word into vocabulary pieces is found left to right, and the scores
at a position depend on the letters before it alone. Distinct words are therefore walked
as a trie, in sorted order: each shared prefix is scored once, and every word's count is
read off at its last letter.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.words import Words, text_chunks

WORD_START = "▁"
KNOWN_WORDS = 2_000_000
"""Distinct words whose counts a task remembers before it starts afresh."""


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece model.

    A model that lists pieces by merge rank has no probabilities; its pieces get Zipf's law over the ranks.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = [model.get_score(i) for i in ids]
    if all(score == -rank for rank, score in enumerate(scores)):
        total = math.log(sum(1 / (rank + 1) for rank in range(len(ids))))
        scores = [-math.log(rank + 1) - total for rank in range(len(ids))]
    return {model.id_to_piece(i): score for i, score in zip(ids, scores, strict=True)}


class UnigramCounter:
    """Token counts of words; a character outside the vocabulary costs one token for each of its bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - 10
        self.longest: dict[str, int] = {}
        for piece in scores:
            self.longest[piece[-1]] = max(self.longest.get(piece[-1], 0), len(piece))

    def count(self, words: Iterable[str]) -> list[int]:
        """Tokens of each word; the words come sorted, so that equal prefixes stand together."""
        scores, longest, counts = self.scores, self.longest, []
        best, tokens, before = [0.0], [0], ""
        for word in words:
            word = WORD_START + word
            shared = len(commonprefix((before, word)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                last = word[end - 1]
                top, least = best[end - 1] + self.unknown, tokens[end - 1] + len(last.encode("utf-8", "replace"))
                for start in range(max(0, end - longest.get(last, 0)), end):
                    score = scores.get(word[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and tokens[start] + 1 < least:
                            top, least = score, tokens[start] + 1
                best.append(top)
                tokens.append(least)
            counts.append(tokens[-1])
            before = word
        return counts


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row; a NULL or empty text has 0 of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(scores)
        known, tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch, texts in text_chunks(batches):
            words = Words(texts, texts.prefix_hashes())
            keys, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
            if len(known) > KNOWN_WORDS:
                known, tokens = known[:0], tokens[:0]
            at = np.searchsorted(known, keys)
            new = np.ones(len(keys), bool)
            inside = at < len(known)
            new[inside] = known[at[inside]] != keys[inside]
            data = texts.data.tobytes()
            spelled = [data[s:e].decode("utf-8", "replace") for s, e in
                       zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)]
            order = sorted(range(len(spelled)), key=spelled.__getitem__)
            counts = np.zeros(len(spelled), np.int64)
            counts[order] = counter.count(spelled[i] for i in order)
            known, tokens = np.concatenate((known, keys[new])), np.concatenate((tokens, counts))
            order = np.argsort(known)
            known, tokens = known[order], tokens[order]
            each = tokens[np.searchsorted(known, keys)][place]
            total = np.bincount(words.doc, each, len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.count), pa.array(total)],
                                             names=["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts of the folder's ``documents`` table.

    The model file is ``piece_bpe_32k.model`` of the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), piece_scores(model_file))
