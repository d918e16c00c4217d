"""Telling which languages a document is written in, and in what proportions.

Each language is a model of the bytes of its words: every byte given the three before it. A document is a mixture in
which each word comes from one language. Expectation-maximisation estimates the proportions, and a language joins a
document's set only if it raises the likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014). A further,
uninformed component takes what no learned language explains, such as other scripts and random keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

from tillflow.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    flatten_strings,
    concat_ranges,
    hash_uint64,
)
from tillflow.llm.documents import unique_column_name, with_struct_fields
from tillflow.llm.words import CHUNK_BYTES, Words, iter_row_chunks, iter_text_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PENALTY = 30.0
MIN_SCORE = 0.5
_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_SMOOTHING = 8.0
_PRIOR_BYTE_PROBABILITY = 1 / 64
_MAX_WORD_EVIDENCE = 12.0
_EM_ITERATIONS = 8
_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, lang_mix ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram counts, one column per language: a megabyte each, for at most ``MAX_LANGUAGES``."""

    languages: list[str]
    counts: Broadcast


class _WordNgrams:
    """The words of some texts that have letters, reduced to lower-case letters and cut into byte n-grams.

    Work on letters is done once per different word, and work on n-grams once per different n-gram.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        different, which = distinct(words.strings())
        letters = pc.utf8_lower(
            pc.ascii_trim(pc.replace_substring_regex(different, r"\PL+", " "), " ")
        )
        lettered = pc.binary_length(letters).to_numpy() > 0
        self.word_of = (np.cumsum(lettered) - 1)[which[lettered[which]]]
        self.words_per_text = np.diff(sizes_to_offsets(lettered[which])[words.bounds])

        padded = pc.binary_join_element_wise(
            " " * (_NGRAM_ORDER - 1),
            letters.filter(lettered).cast(pa.string()),
            " ",
            "",
        )
        data, bounds = flatten_strings(padded)
        self.grams_per_word = np.diff(bounds) - (_NGRAM_ORDER - 1)
        every = np.ndarray(
            len(data),
            "<u4",
            np.append(data, np.zeros(_NGRAM_ORDER, np.uint8)),
            strides=(1,),
        )
        grams, self.gram_of = distinct(
            every[concat_ranges(bounds[:-1], self.grams_per_word)]
        )
        self._grams = grams.to_numpy().astype(np.uint64)

    def buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """From short to long: where the counts are of each n-gram's last bytes, and of those without the very last."""
        for order in range(1, _NGRAM_ORDER + 1):
            unused = 8 * (_NGRAM_ORDER - order)
            ending, context = self._grams >> unused, (self._grams & 0xFFFFFF) >> unused
            yield tuple(
                (hash_uint64(part | np.uint64(kind << 32)) >> (64 - _BUCKET_BITS)).view(
                    np.int64
                )
                for kind, part in ((order, ending), (order + _NGRAM_ORDER, context))
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for chunk in iter_row_chunks(batches):
        for language in chunk["lang"].unique():
            spellings = _WordNgrams(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            uses = np.bincount(
                spellings.gram_of,
                np.repeat(np.bincount(spellings.word_of), spellings.grams_per_word),
            )
            counts = totals.setdefault(language.as_py(), np.zeros(1 << _BUCKET_BITS))
            for buckets in spellings.buckets():
                np.add.at(counts, np.concatenate(buckets), np.tile(uses, 2))
    for language, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(used)),
                "bucket": used,
                "uses": counts[used],
            }
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the whole ``text`` of every row that has one and a ``lang``. Repeated rows count each time."""
    labelled = docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    partial = labelled.mapInArrow(
        _count_ngrams, "lang STRING, bucket BIGINT, uses DOUBLE"
    )
    totals = (
        partial.groupBy("lang", "bucket").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)), np.float32)
    column = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[totals["bucket"].to_numpy(), column.to_numpy()] = totals["uses"].to_numpy()
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(counts))


def _word_log_likelihoods(spellings: _WordNgrams, counts: np.ndarray) -> np.ndarray:
    """Log-likelihoods of each different word, a row per language and a last uninformed one, the best being 0."""
    chance = 1 / 256
    for ending, context in spellings.buckets():
        chance = (np.minimum(counts[ending], counts[context]) + _SMOOTHING * chance) / (
            counts[context] + _SMOOTHING
        )
    per_gram = np.log(
        np.vstack([chance.T, np.full(len(chance), _PRIOR_BYTE_PROBABILITY)]).clip(1e-30)
    )
    starts = sizes_to_offsets(spellings.grams_per_word)[:-1]
    evidence = np.add.reduceat(
        per_gram.astype(np.float32).take(spellings.gram_of, axis=1), starts, axis=1
    )
    return np.maximum(evidence - evidence.max(axis=0), -_MAX_WORD_EVIDENCE)


def _fit_mixture(
    likelihoods: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """EM over each text's ``allowed`` components: its log-likelihood, and each component's share of its bytes."""
    starts = sizes_to_offsets(sizes)[:-1]
    proportions = allowed / allowed.sum(axis=0)
    for _ in range(_EM_ITERATIONS):
        membership = np.repeat(proportions.astype(np.float32), sizes, axis=1)
        membership *= likelihoods
        overall = membership.sum(axis=0)
        membership /= overall
        proportions = np.add.reduceat(membership, starts, axis=1) / sizes
        proportions[proportions < 1e-12] = 0
    explained = np.add.reduceat(membership * lengths, starts, axis=1).astype(np.float64)
    return np.add.reduceat(
        np.log(overall), starts, dtype=np.float64
    ), explained / explained.sum(axis=0)


def _select_languages(
    spellings: _WordNgrams, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """For texts with letters: the components' shares in the selected set, and each one's chance as the only one."""
    sizes = spellings.words_per_text[spellings.words_per_text > 0]
    starts = sizes_to_offsets(sizes)[:-1]
    texts = np.arange(len(sizes))
    evidence = _word_log_likelihoods(spellings, counts).take(spellings.word_of, axis=1)
    likelihoods = np.exp(evidence)
    lengths = spellings.grams_per_word.astype(np.float32)[spellings.word_of]

    alone = np.add.reduceat(evidence, starts, axis=1, dtype=np.float64)
    best = alone.max(axis=0)
    chosen = np.zeros(alone.shape, bool)
    chosen[alone.argmax(axis=0), texts] = True
    odds = np.exp(alone - best)
    shares = chosen.astype(np.float64)

    ceiling, in_full_mixture = _fit_mixture(
        likelihoods, lengths, sizes, np.ones_like(chosen)
    )
    cost = penalty + np.log(sizes) / 2
    for candidate in np.argsort(-in_full_mixture, axis=0, kind="stable"):
        hopeful = np.flatnonzero((ceiling - best > cost) & ~chosen[candidate, texts])
        widened = chosen[:, hopeful]
        widened[candidate[hopeful], np.arange(len(hopeful))] = True
        words = concat_ranges(starts[hopeful], sizes[hopeful])
        fit, fitted = _fit_mixture(
            likelihoods.take(words, axis=1), lengths[words], sizes[hopeful], widened
        )
        pays = fit - best[hopeful] > cost[hopeful]
        gained = hopeful[pays]
        best[gained], chosen[:, gained], shares[:, gained] = (
            fit[pays],
            widened[:, pays],
            fitted[:, pays],
        )
    return shares, odds / odds.sum(axis=0)


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    names = pa.array([*model.languages, UNDETERMINED])
    predicted = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    mix = np.zeros((len(texts), len(model.languages)))
    spellings = _WordNgrams(texts)
    if model.languages and len(spellings.word_of):
        lettered = np.flatnonzero(spellings.words_per_text)
        shares, chances = _select_languages(spellings, model.counts.value, penalty)
        mix[lettered] = shares[:-1].T.round(6)
        top = np.where(
            shares[:-1].any(axis=0),
            shares[:-1].argmax(axis=0),
            chances[:-1].argmax(axis=0),
        )
        confidence = np.where(np.count_nonzero(shares, axis=0) == 1, chances, shares)
        predicted[lettered], scores[lettered] = top, confidence[
            top, np.arange(len(top))
        ].round(6)

    text, language = np.nonzero(mix)
    order = np.lexsort((-mix[text, language], text))
    parts = pa.StructArray.from_arrays(
        [names.take(language[order]), mix[text, language][order]], ["lang", "share"]
    )
    fields = [
        names.take(predicted),
        scores,
        to_list_array(parts, np.count_nonzero(mix, axis=1)),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_mix"])


def _language_id_column(model: LanguageModel, penalty: float) -> Column:
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // 16)

    @arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _identify_batch(texts, model, penalty)
            for texts in iter_text_chunks(batches, chunk_bytes)
        )

    # Declared so, it is not evaluated a second time for a filter on its result.
    return identify.asNondeterministic()(make_valid_utf8("text"))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add ``lang_mix`` (languages and their shares, largest first), the leading ``lang_pred``, and its ``score``.

    The score is the leading language's share of a mixed text, and its posterior chance for a text in one language.
    ``penalty`` is the log-likelihood that a further language must add; the default asks for about five clear words.

    A result depends on the row's whole text alone, however long, so repeated rows agree. A text that is null or has
    no letter is ``und`` with score 0, as is every text if the model learned nothing. Ties go to the first language
    by name. Text in a script that was never learned gets a learned language with a score near 0.
    """
    return with_struct_fields(
        docs, _language_id_column(model, penalty), "lang_pred", "score", "lang_mix"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows whose leading language has at least ``min_score``; a null ``lang`` is filled with that language.

    Texts without letters, in unknown scripts or without a dominant language go. A model that learned nothing can
    judge no language and rejects only the texts without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    name = unique_column_name(docs, "verdict")
    accepted = docs.withColumn(name, _language_id_column(model, PENALTY)).filter(
        col(name)["score"] >= min_score
    )
    return accepted.withColumn("lang", coalesce("lang", col(name)["lang_pred"])).drop(
        name
    )
