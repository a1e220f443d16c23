"""Language identification by Bayesian fusion of a document's text and metadata.

    P(language | all) ~ P(text | language) * P(declared tag | language) * P(language | suffix, domain, host)

The reliability of each tag, suffix and host is estimated from the corpus: every document casts its text-only
posterior as a soft vote, and the votes are summed by group. For long texts the text likelihood dominates, while
short or ambiguous texts depend more on the metadata.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_extract,
    when,
)

from tripstrata.llm.batches import map_texts, sanitize_text, schema_with_doc_id
from tripstrata.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    primary_language,
)
from tripstrata.operators.broadcasts import join_skewed_groups
from tripstrata.operators.keyed import row_count
from tripstrata.workspace import materialize

# Country-code TLDs associated with each language, used to seed the priors.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Prior odds multiplier for the language suggested by a tag or country suffix, before corpus votes are applied.
_HINT_ODDS = 10.0
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SUFFIX_PATTERN = r"\.([a-z][a-z0-9-]*)\.?$"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))\.?$"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)


def markup_language(html: Column) -> Column:
    """Return the language declared on the root element, falling back to a content-language meta tag, or null."""
    return coalesce(
        *(
            primary_language(regexp_extract(html, pattern, 1))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    declared: Column | None = None,
    address: Column | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's `doc_id`, most probable `language`, its probability as `confidence`, and a `kept` flag.

    `declared` is a language tag and `address` is a URL or hostname. `text_language` is the prediction from the
    full `text` alone. `kept` is true if the language is in `accepted` (default: all known languages) with at
    least `min_confidence`. A host's prior is its votes plus `smoothing` pseudocounts distributed according to its
    domain's prior. Domains are likewise smoothed towards their suffix, and suffixes towards the corpus. Each
    row's own vote is excluded from its group totals.

    Text that is null, has no letters or matches no known language is labelled 'und' and not kept. If there are no
    known languages, none can be ruled out, so all texts with letters are kept. Null or unknown tags are ignored,
    and rows without an address are grouped as one host. Ties are broken alphabetically. Duplicate rows all vote
    and are all returned, regardless of id. Empty input produces empty output.
    """
    languages = profiles.languages
    null_string = lit(None).cast("string")
    tag = primary_language(null_string if declared is None else declared)
    host = regexp_extract(
        lower(null_string if address is None else address), _HOST_PATTERN, 1
    )
    texts = documents.select(
        "doc_id",
        sanitize_text(),
        coalesce(host, lit("")).alias("host"),
        greatest(array_position(lit(languages), tag) - 1, lit(0)).alias("declared"),
    )
    evidence = map_texts(
        texts,
        partial(_score_texts, profiles),
        "log_likelihoods array<double>, votes array<double>",
    )
    evidence = materialize(evidence, "language-evidence")

    vote_sums = array(
        *(
            F.sum(col("votes")[language_index])
            for language_index in range(len(languages))
        )
    ).alias("votes")
    by_tag = np.zeros((len(languages), len(languages)))
    for tag_index, tag_votes in evidence.groupBy("declared").agg(vote_sums).collect():
        by_tag[tag_index] = tag_votes
    with_host_votes = join_skewed_groups(
        evidence, _aggregate_host_votes(evidence, vote_sums, languages), ["host"]
    )
    predictions = with_host_votes.mapInArrow(
        partial(_combine_evidence, languages, by_tag, smoothing),
        schema_with_doc_id(
            evidence, "language string, confidence double, text_language string"
        ),
    )
    if accepted is None:
        accepted = set(languages) - {UNDETERMINED} or languages
    is_accepted = col("language").isin(sorted(accepted))
    return predictions.withColumn(
        "kept", is_accepted & (col("confidence") >= min_confidence)
    )


def _score_texts(profiles: LanguageProfiles, texts: pa.Array) -> list[list]:
    log_likelihoods, has_letters = profiles.log_likelihoods(texts)
    return [
        log_likelihoods.tolist(),
        (_posterior(log_likelihoods) * has_letters[:, None]).tolist(),
    ]


def _aggregate_host_votes(
    evidence: DataFrame, vote_sums: Column, languages: list[str]
) -> DataFrame:
    """Return each host's `rows` count, its host, domain and suffix vote totals, and its `country` language index."""
    n_rows = row_count().alias("rows")
    hosts = evidence.groupBy("host").agg(vote_sums, n_rows)
    host_parts = {
        "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": regexp_extract("host", _SUFFIX_PATTERN, 1),
    }
    hosts = materialize(hosts.withColumns(host_parts), "hosts")
    domains = materialize(hosts.groupBy(*host_parts).agg(vote_sums, n_rows), "domains")
    suffixes = materialize(
        domains.groupBy("suffix").agg(vote_sums.alias("suffix_votes"), n_rows),
        "suffixes",
    )
    domains = join_skewed_groups(
        domains.withColumnRenamed("votes", "domain_votes"), suffixes, ["suffix"]
    )
    domains = materialize(domains, "domain-votes")
    joined = join_skewed_groups(
        hosts.withColumnRenamed("votes", "host_votes"), domains, list(host_parts)
    )
    country_language = lit(0)
    for language_index, language in enumerate(languages):
        if language in COUNTRY_SUFFIXES:
            country_language = when(
                col("suffix").isin(*COUNTRY_SUFFIXES[language]), language_index
            ).otherwise(country_language)
    return materialize(
        joined.withColumn("country", country_language).drop(*host_parts), "host-votes"
    )


def _combine_evidence(
    languages: list[str],
    by_tag: np.ndarray,
    smoothing: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    language_codes = pa.array(languages)
    corpus_prior = _normalize(by_tag.sum(axis=0) + 1)
    # Row k is the corpus prior given a hint for language k. Row 0 means no hint.
    hint_priors = _normalize(
        corpus_prior * (1 + (_HINT_ODDS - 1) * np.diag(np.arange(len(languages)) > 0))
    )

    def smooth_votes(votes: np.ndarray, parent_prior: np.ndarray) -> np.ndarray:
        return _normalize(np.maximum(votes, 0) + smoothing * parent_prior)

    for batch in batches:
        log_likelihoods, suffix_votes, domain_votes, host_votes, doc_votes = (
            batch[name].flatten().to_numpy().reshape(-1, len(languages))
            for name in (
                "log_likelihoods",
                "suffix_votes",
                "domain_votes",
                "host_votes",
                "votes",
            )
        )
        # Each level excludes the votes of the level below it to avoid double counting.
        prior = hint_priors[batch["country"].to_numpy()]
        for level_votes in (
            suffix_votes - domain_votes,
            domain_votes - host_votes,
            host_votes - doc_votes,
        ):
            prior = smooth_votes(level_votes, prior)
        tag = batch["declared"].to_numpy()
        tag_odds = np.where(
            tag[:, None] > 0,
            smooth_votes(by_tag[tag] - doc_votes, hint_priors[tag]) / corpus_prior,
            1,
        )
        posterior = _posterior(
            log_likelihoods + np.log(prior) + np.log(tag_odds)
        ) * doc_votes.any(axis=1, keepdims=True)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "language": language_codes.take(posterior.argmax(axis=1)),
                "confidence": posterior.max(axis=1),
                "text_language": language_codes.take(doc_votes.argmax(axis=1)),
            }
        )


def _posterior(log_weights: np.ndarray) -> np.ndarray:
    return _normalize(np.exp(log_weights - log_weights.max(axis=-1, keepdims=True)))


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
