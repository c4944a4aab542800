"""URL filtering with allow/block rules and a fallback classifier.

The host and path are segmented into words by a unigram model and scored with multinomial naive
Bayes. When no labelled URLs are available, blocklist keywords provide weak labels for the corpus's
hosts, and the classifier learns which other words co-occur with them.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)

from tickwright.llm.arrays import decode_strings
from tickwright.llm.columns import derive_columns, record
from tickwright.llm.urls import MAX_WORD_LETTERS, Segmenter, extract_host, extract_path

# Host keywords that indicate gambling, adult content, drug sales, advertising or fraud.
BLOCKLIST_KEYWORDS = """
    casino casinos poker roulette blackjack jackpot gambling bets betting bookmaker lottery
    adult porn xxx erotic escort escorts nudes camgirls
    pills viagra cialis steroids
    ads adserver adclick clickbait popunder
    spam scam phishing malware warez keygen payday
""".split()

# Words that are common in site names, regardless of the content language.
COMMON_URL_WORDS = """
    www web mail mobile blog news wiki forum shop store online app cloud com org net edu gov info
    example best top free cheap buy sale deal deals win play game games live hot fast easy my the
    home world daily times city travel food health sport sports music video book books school
    science tech bank money club group media click track link search
""".split()

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^<>]*+>|&#?\w++;"
_NAME_WORD_SHARE = 1e-4
_SMOOTHING = 0.1


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model of the log odds of blocking: a ``prior`` plus per-word ``weights``."""

    segmenter: Segmenter
    prior: float
    weights: dict[str, float]


def train_segmenter(pages: DataFrame, max_words: int = 200_000) -> Segmenter:
    """Train a unigram model on the ``max_words`` most frequent words in the ``html`` column.

    A word must occur on at least two hosts. Otherwise a site's own name would enter the vocabulary
    and never be split.
    """
    text = lower(regexp_replace("html", _MARKUP_PATTERN, " "))
    pattern = rf"(?<!\p{{L}})[a-z]{{1,{MAX_WORD_LETTERS}}}+(?!\p{{L}})"
    word = explode(regexp_extract_all(text, lit(pattern), 0))
    top_words = (
        pages.select(xxhash64(extract_host("url")).alias("host"), "html")
        .select("host", word.alias("word"))
        .groupBy("word")
        .agg(count("*").alias("uses"), (F.min("host") < F.max("host")).alias("spread"))
        .filter("spread")
        .select("word", "uses")
        .orderBy(desc("uses"), "word")
        .limit(max_words)
        .toArrow()
    )
    counts = Counter(dict(zip(*top_words.to_pydict().values(), strict=True)))
    min_count = max(1.0, _NAME_WORD_SHARE * counts.total())
    return Segmenter(
        counts
        | Counter(dict.fromkeys([*BLOCKLIST_KEYWORDS, *COMMON_URL_WORDS], min_count))
    )


def label_by_keywords(
    urls: DataFrame,
    segmenter: Segmenter,
    keywords: Collection[str] = BLOCKLIST_KEYWORDS,
) -> DataFrame:
    """Add a ``blocked`` flag: whether any word in the host of ``url`` is in ``keywords``."""
    words = _tokenize(urls.sparkSession, segmenter, extract_host("url"))
    return urls.withColumn("blocked", arrays_overlap(words, lit(sorted(keywords))))


def train_url_model(
    examples: DataFrame, segmenter: Segmenter, max_words: int = 200_000
) -> UrlModel:
    """Fit naive Bayes on ``url`` and ``blocked``, using the ``max_words`` most frequent words.

    Rows with a null label are ignored. Unless both classes are present, only the prior is learned.
    """
    labelled = examples.filter(col("blocked").isNotNull())
    count_exprs = count_if("blocked").alias("bad"), count_if(~col("blocked")).alias(
        "good"
    )
    n_blocked, n_allowed = labelled.agg(*count_exprs).first()
    prior = math.log((n_blocked + 1) / (n_allowed + 1))
    if not (n_blocked and n_allowed):
        return UrlModel(segmenter, prior, {})

    words = _tokenize_url(examples.sparkSession, segmenter)
    counts = (
        labelled.select("blocked", explode(words).alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
        .orderBy(desc(col("bad") + col("good")), "word")
        .take(max_words)
    )
    blocked_total, allowed_total = (
        sum(row[label] + _SMOOTHING for row in counts) for label in ("bad", "good")
    )
    weights = {
        word: math.log((blocked + _SMOOTHING) / blocked_total)
        - math.log((allowed + _SMOOTHING) / allowed_total)
        for word, blocked, allowed in counts
    }
    return UrlModel(segmenter, prior, weights)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``tokens`` and ``block_probability``.

    The longest matching rule applies, with block rules winning ties; ``rule`` is its host and path.
    If no rule matches, the model blocks URLs with a probability above 0.5. A URL that is null or
    lacks ``://`` has an empty host and path and is classified by the prior. Rows are classified
    independently, and URLs are never truncated. Empty input returns no rows. Existing columns are
    preserved unless an added column has the same name.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def sum_token_weights(tokens: pa.Array) -> pa.Array:
        weights = broadcast_weights.value
        sums = [
            sum(weights.get(word, 0.0) for word in words)
            for words in tokens.to_pylist()
        ]
        return pa.array(sums, pa.float64())

    def score_url(tokens: Column) -> Column:
        log_odds = model.prior + sum_token_weights(tokens)
        return record(
            host=extract_host("url"),
            path=extract_path("url"),
            tokens=tokens,
            odds=log_odds,
        )

    def assign_verdict(url: Column) -> Column:
        matched_rule = _match_rule(rules, url["host"], url["path"])
        model_verdict = when(url["odds"] > 0, "block").otherwise("allow")
        return record(
            host=url["host"],
            path=url["path"],
            rule=matched_rule["rule"],
            verdict=coalesce(matched_rule["verdict"], model_verdict),
            tokens=url["tokens"],
            block_probability=1 / (1 + exp(-url["odds"])),
        )

    return derive_columns(
        pages,
        _tokenize_url(pages.sparkSession, model.segmenter),
        score_url,
        assign_verdict,
    )


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matched_rule = when(lit(False), record(rule=lit(""), verdict=lit("")))
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
    ):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        decision = record(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict))
        matched_rule = matched_rule.when(is_match, decision)
    return matched_rule


def _tokenize_url(spark: SparkSession, segmenter: Segmenter) -> Column:
    return _tokenize(spark, segmenter, concat(extract_host("url"), extract_path("url")))


def _tokenize(spark: SparkSession, segmenter: Segmenter, url_text: Column) -> Column:
    broadcast_counts = spark.sparkContext.broadcast(segmenter.counts)

    @arrow_udf("array<string>")
    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = lru_cache(2**16)(Segmenter(broadcast_counts.value).tokens)
        for batch in batches:
            split_urls = (text.split("/") for text in decode_strings(batch))
            token_lists = [
                [word for part in parts for word in tokenize(part)]
                for parts in split_urls
            ]
            yield pa.array(token_lists, pa.list_(pa.string()))

    return tokenize_batches(url_text)
