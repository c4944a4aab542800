"""Document toxicity scoring based on clauses matched by a weighted abuse grammar.

The grammar is fixed. Training on labelled documents learns which words and stems are insults in
this corpus, in any language, and calibrates the score against match weight and text length.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    length,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickwright.llm.abuse_grammar import (
    SEED_INSULTS,
    AbuseGrammar,
    Match,
    entries_of,
    tokens_of,
)
from tickwright.llm.arrays import split_batches, iter_column_slices, decode_strings
from tickwright.llm.columns import derive_columns
from tickwright.operators.joins import broadcast_if_small
from tickwright.sources.scratch import Workbench

_SEED_WEIGHT = 0.9
# A word is a candidate if at least this share of its documents, and at least two, are toxic.
_MIN_TOXIC_SHARE = 0.6
# A stem must also have this many inflected forms in toxic documents.
_MIN_FORMS = 3
# Smoothing pseudo-count per candidate. The prior toxic rate is zero except for seed insults.
_PRIOR_DOCUMENTS = 8.0
_MIN_WEIGHT = 0.05
_WORDS_PER_FLUSH = 500_000
_RIDGE = 0.1
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_matches": pa.int64(),
        "evidence": pa.float64(),
        "worst_clause": pa.string(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights for ``insults`` and a linear model of the log odds of toxicity.

    ``calibration`` holds the intercept and the coefficients of ln(1 + summed clause weights) and
    ln(1 + token count). The defaults give a usable model without training.
    """

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, _SEED_WEIGHT)
    )
    calibration: tuple[float, float, float] = (-2.5, 8.0, -0.3)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and supporting columns, using only the full ``text``.

    ``evidence`` sums the weights of the ``n_matches`` clauses matched in ``n_tokens`` tokens, and
    ``worst_clause`` is the highest-weighted match. Null or empty text has no matches and scores
    low. Rows are scored independently, so duplicates get the same score. Empty input returns no
    rows. Existing columns are preserved unless an added column has the same name.
    """
    broadcast_insults = documents.sparkSession.sparkContext.broadcast(model.insults)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = AbuseGrammar(broadcast_insults.value)
        for texts in batches:
            for chunk in iter_column_slices(texts):
                yield pa.array(
                    [
                        _summarize_matches(*grammar.scan(t))
                        for t in decode_strings(texts[chunk])
                    ],
                    _SCAN_RESULT_TYPE,
                )

    def add_score(scan: Column) -> Column:
        intercept, evidence_coef, length_coef = model.calibration
        linear_term = evidence_coef * log1p(scan["evidence"]) + length_coef * log1p(
            scan["n_tokens"]
        )
        return scan.withField("score", 1 / (1 + exp(-intercept - linear_term)))

    return derive_columns(documents, scan_texts("text"), add_score)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_words: int = 20_000,
) -> ToxicityModel:
    """Train a model from ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Uses at most ``max_examples`` labelled documents, sampled by hash, and ``max_words`` candidate
    insults, which bounds the data broadcast and collected. Null labels and ids are ignored.
    Texts are deduplicated and count as toxic if any copy is labelled toxic. Returns the default
    model unless both classes are present.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .select("doc_id", (col("toxic") > 0).alias("toxic"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with Workbench(documents.sparkSession) as workbench:
        examples = _deduplicate_texts(labelled, workbench)
        n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
        if not 0 < n_toxic < n_examples:
            return ToxicityModel()
        insults = _learn_insult_weights(examples, max_words)
        scored = score_toxicity(examples, ToxicityModel(insults))
        features = scored.select(
            lit(1.0), log1p("evidence"), log1p("n_tokens"), "toxic"
        )
        *inputs, targets = (column.to_numpy() for column in features.toArrow().columns)
    return ToxicityModel(insults, _fit_calibration(np.stack(inputs, axis=1), targets))


def _deduplicate_texts(labelled: DataFrame, workbench: Workbench) -> DataFrame:
    """Return one row per ``text``, preferring a ``toxic`` row.

    Texts are materialized as they are read, and only their digests are shuffled. Duplicate document
    ids can make the retained rows outnumber the labels, so the size is checked before broadcasting.
    """
    row_id = monotonically_increasing_id().alias("row")
    digest = unhex(sha2("text", 256)).alias("digest")
    indexed = workbench.store(
        labelled.select(row_id, digest, "text", "toxic"), "examples"
    )
    retained_ids = (
        indexed.groupBy("digest").agg(max_by("row", "toxic").alias("row")).select("row")
    )
    retained_ids = broadcast_if_small(workbench.store(retained_ids, "kept"))
    return indexed.join(retained_ids, "row", "semi").select("text", "toxic")


def _summarize_matches(
    n_tokens: int, matches: list[Match]
) -> tuple[int, int, float, str | None]:
    worst_clause = max(matches).clause if matches else None
    return n_tokens, len(matches), sum(match.weight for match in matches), worst_clause


def _learn_insult_weights(examples: DataFrame, max_words: int) -> dict[str, float]:
    """Select terms that explain the toxic examples and weight each by its toxic document share.

    Noisy-OR is used only for selection. Insults tend to co-occur and share the attribution, so it
    would underestimate their weights.
    """
    candidates = (
        _find_candidate_terms(examples).orderBy(desc("toxic"), "entry").take(max_words)
    )
    term_ids = {row.entry: term_id for term_id, row in enumerate(candidates)}

    @arrow_udf("array<int>")
    def extract_term_ids(texts: pa.Array) -> pa.Array:
        word_sets = (set(tokens_of(text)) for text in decode_strings(texts))
        term_sets = (
            term_ids.keys() & chain.from_iterable(map(entries_of, words))
            for words in word_sets
        )
        return pa.array(
            [sorted(map(term_ids.get, terms)) for terms in term_sets],
            pa.list_(pa.int32()),
        )

    toxic_doc_terms = (
        examples.where("toxic")
        .select(extract_term_ids("text"))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    toxic_counts = np.bincount(
        toxic_doc_terms.flatten().to_numpy(), minlength=len(term_ids)
    )
    doc_counts = toxic_counts + [row.harmless for row in candidates]
    prior = np.array([_SEED_WEIGHT * (term in SEED_INSULTS) for term in term_ids])
    is_selected = _fit_noisy_or(toxic_doc_terms, doc_counts, prior) >= _MIN_WEIGHT
    weights = (
        (is_selected * _smoothed_share(toxic_counts, doc_counts, prior))
        .round(6)
        .tolist()
    )
    lexicon = ToxicityModel().insults | dict(zip(term_ids, weights, strict=True))
    return {term: weight for term, weight in lexicon.items() if weight}


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return seeds and mostly toxic words and stems, with ``toxic`` and ``harmless`` counts.

    A stem's counts sum the document frequencies of all its forms. The forms must diverge right
    after the stem, so that it is their longest common prefix.
    """

    @arrow_udf("array<string>")
    def expand_terms(words: pa.Array) -> pa.Array:
        return pa.array(map(entries_of, decode_strings(words)), pa.list_(pa.string()))

    term = col("entry")
    toxic = col("toxic")
    harmless = col("harmless")
    totals = F.sum(toxic).alias("toxic"), F.sum(harmless).alias("harmless")
    next_letter = when(toxic > 0, F.ascii(substring("word", length(term), 1)))
    has_inflections = (count(next_letter) >= _MIN_FORMS) & (
        F.min(next_letter) < F.max(next_letter)
    )
    is_mostly_toxic = (toxic >= 2) & (toxic >= _MIN_TOXIC_SHARE * (toxic + harmless))
    is_stem = term.endswith("-")
    is_seed = term.isin(SEED_INSULTS)
    return (
        examples.mapInArrow(
            _count_document_frequencies, "word string, toxic long, harmless long"
        )
        .groupBy("word")
        .agg(*totals)
        .withColumn("entry", explode(expand_terms("word")))
        # Whole-word totals are already final, so drop non-candidates before the second shuffle.
        .where(is_stem | is_mostly_toxic | is_seed)
        .groupBy(term)
        .agg(*totals, has_inflections.alias("inflects"))
        .where(is_mostly_toxic & (col("inflects") | ~is_stem) | is_seed)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and harmless documents containing each word within a partition."""
    doc_counts, toxic_counts = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        toxic_array = np.array(
            [toxic_counts.get(word, 0) for word in doc_counts], np.int64
        )
        columns = {
            "word": pa.array(list(doc_counts), pa.string()),
            "toxic": toxic_array,
            "harmless": np.fromiter(doc_counts.values(), np.int64) - toxic_array,
        }
        doc_counts.clear()
        toxic_counts.clear()
        return pa.record_batch(columns)

    for batch in split_batches(batches, "text"):
        for text, is_toxic in zip(
            decode_strings(batch["text"]), batch["toxic"].to_pylist(), strict=True
        ):
            words = set(tokens_of(text))
            doc_counts.update(words)
            toxic_counts.update(words if is_toxic else ())
        if len(doc_counts) > _WORDS_PER_FLUSH:
            yield flush()
    yield flush()


def _fit_noisy_or(
    toxic_doc_terms: pa.ListArray, doc_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each term alone makes a document toxic, using EM.

    ``toxic_doc_terms`` lists the candidates in each toxic example. A term that only co-occurs with
    real insults, as in near-duplicates of one toxic text, is explained away and its weight decays.
    """
    term_ids = toxic_doc_terms.flatten().to_numpy()
    doc_indices = toxic_doc_terms.value_parent_indices().to_numpy()
    weights = np.full(len(doc_counts), 0.5)
    max_delta = 1.0
    while max_delta > 1e-4:
        p_harmless = np.exp(np.bincount(doc_indices, np.log1p(-weights[term_ids])))
        expected_counts = np.bincount(
            term_ids,
            weights[term_ids] / (1 - 0.99 * p_harmless[doc_indices]),
            len(doc_counts),
        )
        updated = _smoothed_share(expected_counts, doc_counts, prior)
        weights, max_delta = updated, np.abs(updated - weights).max(initial=0)
    return weights


def _smoothed_share(
    toxic_counts: np.ndarray, doc_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    return (toxic_counts + _PRIOR_DOCUMENTS * prior) / (doc_counts + _PRIOR_DOCUMENTS)


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit logistic regression by damped Newton steps, lightly regularized towards the defaults."""
    default_coefs = np.array(ToxicityModel().calibration)

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        penalty = _RIDGE * np.sum((coefs - default_coefs) ** 2) / 2
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

    coefs, step = default_coefs, np.ones(3)
    while np.abs(step).max() > 1e-8:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (probs * (1 - probs)) @ features + _RIDGE * np.eye(3)
        neg_gradient = features.T @ (labels - probs) + _RIDGE * (default_coefs - coefs)
        step = np.linalg.solve(hessian, neg_gradient)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs = coefs + step
    return tuple(coefs.round(6).tolist())
