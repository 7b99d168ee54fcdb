"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector by rotating the first by two places and the second by one and
multiplying all three; a text is the bundle (sum) of its trigram vectors. The
bundles of labelled texts, added up by language, are the prototypes, and a text
has the language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.documents import documents

DIMENSIONS = 1024
#: Prototypes are fitted on about this many labelled texts, drawn by a hash of their id.
TRAINING_TEXTS = 10_000
UNKNOWN = "und"
#: A text whose best score is lower is in none of the known languages. Random letters mostly stay below it.
LEAST_SCORE = 0.12
#: Texts of fewer distinct trigrams, such as a single name, are too short to be rejected by their score.
JUDGED_TRIGRAMS = 30
#: Trigram vectors that are made at a time, about 4 KB each.
GRAM_VECTORS = 10_000
_SHIFT = 21  # bits that hold any code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=50_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([code, DIMENSIONS]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams of letters and their counts; one blank stands for what is between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]])
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    return np.unique(codes[:-2] << 2 * _SHIFT | codes[1:-1] << _SHIFT | codes[2:], return_counts=True)


def _bound(grams: np.ndarray) -> np.ndarray:
    """The vector of each trigram, one row each."""
    mask = (1 << _SHIFT) - 1
    places = [grams >> 2 * _SHIFT, grams >> _SHIFT & mask, grams & mask]
    known, at = np.unique(np.concatenate(places), return_inverse=True)
    letters = np.stack([_letter_vector(int(c)) for c in known])
    first, second, third = at.reshape(3, -1)
    return (np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]).astype(np.float32)


def bundles(texts: pd.Series) -> np.ndarray:
    """The normalised bundle of each text; zeros where a text is null or has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    found = [trigrams(t) if isinstance(t, str) else (np.empty(0, np.int64),) * 2 for t in texts]
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True) if found else ([], [])
    if not len(grams):
        return out
    ends = np.cumsum([len(own) for own, _ in found])
    counts = np.concatenate([c for _, c in found]).astype(np.float32)
    rows = np.repeat(np.arange(len(found)), np.diff(ends, prepend=0))
    by = np.argsort(at, kind="stable")
    # Texts with many different letters have many trigrams, so the vectors of only some exist at a time.
    for first in range(0, len(grams), GRAM_VECTORS):
        vectors = _bound(grams[first:first + GRAM_VECTORS])
        own = np.sort(by[slice(*np.searchsorted(at[by], [first, first + GRAM_VECTORS]))])
        edges = np.searchsorted(rows[own], np.arange(len(found) + 1))
        for row in np.flatnonzero(np.diff(edges)):
            part = own[edges[row]:edges[row + 1]]
            out[row] += counts[part] @ vectors[at[part] - first]
    return out / np.maximum(np.linalg.norm(out, axis=1), 1e-9)[:, None]


def _small(batches: Iterator[pd.DataFrame], rows: int = 250) -> Iterator[pd.DataFrame]:
    """Batches of few texts, so that the trigrams of one fit in memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def fit_prototypes(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """One normalised vector for each ``lang`` of ``labelled`` (``doc_id, text, lang``).

    All texts are used up to ``max_texts`` of them, else a share of about that many.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, max_texts / max(1, labelled.count()))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < int(share * 1_000_000))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in _small(batches):
            vectors = bundles(batch["text"])
            for lang in batch["lang"].unique():
                sums[lang] = sums.get(lang, 0) + vectors[(batch["lang"] == lang).to_numpy()].sum(axis=0)
        yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    # A few tasks hold the bounded sample, so the driver gets a few rows for each language.
    parts = drawn.select("text", "lang").repartition(12).mapInPandas(add_up, "lang string, bundle array<float>").collect()
    sums: dict[str, np.ndarray] = {}
    for lang, bundle in parts:
        sums[lang] = sums.get(lang, 0) + np.array(bundle)
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(sums.items())}


def _predicted(texts: pd.Series, prototypes: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text."""
    langs = np.array(list(prototypes) or [UNKNOWN])
    matrix = np.stack(list(prototypes.values()) or [np.zeros(DIMENSIONS)]).astype(np.float32)
    vectors = bundles(texts)
    cosines = vectors @ matrix.T
    known = vectors.any(axis=1)
    return (np.where(known, langs[cosines.argmax(axis=1)], UNKNOWN),
            np.where(known, cosines.max(axis=1).clip(0, 1), 0.0).astype(float))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The language of every row: ``doc_id, lang_pred, score``.

    ``score`` is the cosine with the language's prototype, 0 where it is negative.
    Null texts and texts without a letter, and all texts if there is no prototype,
    are ``und`` with score 0. Whole texts are read; nothing but the text is used.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            langs, scores = _predicted(batch["text"], prototypes)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": langs, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def held_out():
    """One document in four, by a checksum of its id, is never trained on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = documents(spark, data_dir)
    return identify(docs, fit_prototypes(docs.filter(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The documents less those in no known language.

    These are null texts, texts without a letter, and texts that score below
    ``LEAST_SCORE`` with every prototype though they are long enough to tell. Without
    prototypes every text with a letter stays. Each row is decided by its text alone.
    """
    def accepted(text: str | None, score: float) -> bool:
        if not isinstance(text, str):
            return False
        if prototypes and score >= LEAST_SCORE:
            return True
        distinct = len(trigrams(text)[0])
        return 0 < distinct and (not prototypes or distinct < JUDGED_TRIGRAMS)

    @F.pandas_udf("boolean")
    def in_a_language(texts: pd.Series) -> pd.Series:
        kept = [accepted(text, score) for batch in _small([texts.to_frame("text")])
                for text, score in zip(batch["text"], _predicted(batch["text"], prototypes)[1])]
        return pd.Series(kept, dtype=bool)

    return docs.filter(in_a_language("text"))
