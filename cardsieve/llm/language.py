"""Language identification by Bayesian fusion of a text with its source metadata.

    P(language | all) ~ P(language | suffix, domain, host) * P(text | language) * P(declared | language)

The prior and the reliability of declared languages are estimated from the corpus by summing text-only probabilities.
The prior is smoothed hierarchically over corpus, suffix (TLD), domain and host: each level adds its own counts to
`prior_strength` pseudo-counts from its parent. Each level excludes the rows of the level below, so that no row is
counted twice or contributes to its own prior.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from cardsieve.functions.constants import literal_array, literal_map
from cardsieve.llm.expressions import let, total
from cardsieve.llm.frames import KEY, store, with_key, exclude_keys
from cardsieve.llm.language_model import UNSEEN_SHARE, LanguageModel
from cardsieve.llm.markup import (
    declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    visible_text,
)
from cardsieve.operators.groups import SaltedGroups
from cardsieve.sources.tables import require_columns

UNDETERMINED = "und"

# Primary language of selected country-code TLDs. This is only a hint, quickly outweighed by the corpus counts.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}


@dataclass(frozen=True)
class FusionConfig:
    """Priors and acceptance thresholds for language identification.

    `declared_trust` is the assumed accuracy of declared languages, before it is updated from the corpus. A language is
    accepted with a posterior of at least `min_confidence` and a fit of at least `min_fit`. A text fails the fit check
    if well over half of its trigrams are unseen in every known language.
    """

    prior_strength: float = 8.0
    declared_trust: float = 0.9
    min_confidence: float = 0.8
    min_fit: float = math.log(UNSEEN_SHARE) / 2
    suffix_languages: Mapping[str, str] = field(default_factory=SUFFIX_LANGUAGES.copy)


DEFAULT_FUSION_CONFIG = FusionConfig()


def page_evidence(pages: DataFrame) -> DataFrame:
    """Convert pages (page_id, url, html) to the input schema of `identify_languages`."""
    html = col("html").cast("string")
    url = col("url").cast("string")
    features = {
        "text": visible_text(html),
        "host": extract_host(url),
        "declared": declared_language(html),
    }
    return pages.select(
        "page_id", *(value.alias(name) for name, value in features.items())
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Convert documents (doc_id, text, source) to the input schema of `identify_languages`.

    The source is used as the host, and the declared language is null.
    """
    host = col("source").cast("string")
    declared = lit(None).cast("string")
    return documents.select(
        "doc_id",
        col("text").cast("string"),
        host.alias("host"),
        declared.alias("declared"),
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    id_columns: list[str],
    config: FusionConfig = DEFAULT_FUSION_CONFIG,
) -> DataFrame:
    """Return `id_columns`, language, confidence, accepted and text_language for each row (text, host, declared).

    `language` is the model's most probable language, with ties going to the first, and `confidence` is its posterior.
    `text_language` is the text-only prediction. The result is 'und' with confidence 0 if the text has no letters
    (including null and empty texts), if it fits no known language, or if the model has no languages. A null host is
    ignored, as is a declared language that is null or unknown to the model. Long texts are not truncated, ids may be
    null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    require_columns(df, [*id_columns, "text", "host", "declared"])
    if not model.languages:
        defaults = {
            "language": UNDETERMINED,
            "confidence": 0.0,
            "accepted": False,
            "text_language": UNDETERMINED,
        }
        return df.select(
            *id_columns, *(lit(value).alias(name) for name, value in defaults.items())
        )
    languages = lit(model.languages)
    host = coalesce("host", lit(""))
    inputs = df.select(
        struct(*id_columns).alias("ids"),
        "text",
        host.alias("host"),
        coalesce(array_position(languages, col("declared")), lit(0))
        .cast("int")
        .alias("declared"),
    )
    is_identifiable = (col("letters") > 0) & (col("fit") >= config.min_fit)
    text_probs = transform(
        _softmax(col("evidence")),
        lambda prob: when(is_identifiable, prob).otherwise(0.0),
    )
    scored = store(
        model.add_likelihoods(inputs)
        .withColumns({"own": text_probs, "legible": is_identifiable})
        .drop("letters", "fit")
    )

    corpus_probs, declared_probs = _corpus_statistics(
        scored, len(model.languages), config
    )
    declared_log_probs = literal_array(
        np.log(declared_probs).tolist(), "array<double>"
    )[col("declared")]
    log_prior = transform("prior", lambda prob: log(prob))
    fused = _with_priors(scored, model.languages, corpus_probs, config).withColumn(
        "posterior",
        _softmax(
            _add_arrays(_add_arrays(log_prior, col("evidence")), declared_log_probs)
        ),
    )

    def predict_language(probs_column: str) -> Column:
        best = languages[array_position(probs_column, array_max(probs_column)) - 1]
        return when(col("legible"), best).otherwise(UNDETERMINED)

    confidence = when(col("legible"), F.round(array_max("posterior"), 6)).otherwise(0.0)
    return fused.select(
        "ids.*",
        predict_language("posterior").alias("language"),
        confidence.alias("confidence"),
        (col("legible") & (confidence >= config.min_confidence)).alias("accepted"),
        predict_language("own").alias("text_language"),
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    config: FusionConfig = DEFAULT_FUSION_CONFIG,
) -> DataFrame:
    """Keep documents whose language is accepted and is in `wanted`, if given. All columns are preserved."""
    identified = identify_languages(
        with_key(document_evidence(documents)), model, KEY, config
    )
    should_keep = col("accepted") & col("language").isin(
        model.languages if wanted is None else wanted
    )
    return exclude_keys(documents, identified.where(~should_keep))


def _corpus_statistics(
    scored: DataFrame, n_languages: int, config: FusionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the language distribution and P(declared | language), whose first row (no declaration) is all ones."""
    counts = np.zeros((n_languages + 1, n_languages))
    for declared, prob_sums in (
        scored.groupBy("declared").agg(_sum_elementwise("own", n_languages)).collect()
    ):
        counts[declared] = prob_sums
    totals = counts.sum(axis=0) + 1
    prior_confusion = (
        config.declared_trust * np.eye(n_languages)
        + (1 - config.declared_trust) / n_languages
    )
    confusion = counts[1:] + config.prior_strength * prior_confusion
    return totals / totals.sum(), np.vstack(
        [np.ones(n_languages), confusion / confusion.sum(axis=0)]
    )


def _with_priors(
    scored: DataFrame,
    languages: list[str],
    corpus_probs: np.ndarray,
    config: FusionConfig,
) -> DataFrame:
    """Add the `prior` column. Rows are aggregated by host, and higher levels are rolled up from the host totals."""
    n_languages, host = len(languages), col("host")

    def update_prior(prior: Column, counts_column: str, excluded_column: str) -> Column:
        counts = zip_with(
            counts_column,
            excluded_column,
            lambda parent, child: greatest(parent - child, lit(0.0)),
        )
        return _normalise(
            zip_with(
                counts, prior, lambda count, prob: count + config.prior_strength * prob
            )
        )

    by_host = SaltedGroups(scored, ["host"], ["ids", "evidence"])
    hosts = by_host.summarise(of_host=_sum_elementwise("own", n_languages)).where(
        host != ""
    )
    hosts = store(
        hosts.withColumns({"domain": extract_domain(host), "suffix": extract_tld(host)})
    )
    by_domain = SaltedGroups(hosts, ["suffix", "domain"], ["host"])
    domains = by_domain.summarise(of_domain=_sum_elementwise("of_host", n_languages))
    domains = SaltedGroups(domains, ["suffix"], ["domain"]).with_totals(
        of_suffix=_sum_elementwise("of_domain", n_languages)
    )

    corpus_prior = literal_array(corpus_probs.tolist(), "double")
    hints = literal_map({"": "", **config.suffix_languages})
    hint_one_hot = transform(
        lit(languages),
        lambda name: name.eqNullSafe(try_element_at(hints, "suffix")).cast("int"),
    )
    suffix_prior = update_prior(
        _normalise(_add_arrays(corpus_prior, hint_one_hot)), "of_suffix", "of_domain"
    )
    domain_prior = update_prior(suffix_prior, "of_domain", "of_host")
    hosts = by_domain.attach(domains).select(
        "host", by_host.mask, "of_host", domain_prior.alias("above")
    )
    prior = when(host == "", corpus_prior).otherwise(
        update_prior(col("above"), "of_host", "own")
    )
    return by_host.attach(hosts, "left").withColumn("prior", prior)


def _sum_elementwise(name: str, size: int) -> Column:
    return array(*(F.sum(col(name)[i]) for i in range(size)))


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _normalise(weights: Column) -> Column:
    return let(
        weights,
        lambda bound: let(
            total(bound), lambda weight_sum: transform(bound, lambda x: x / weight_sum)
        ),
    )


def _softmax(scores: Column) -> Column:
    def shift_and_exp(logits: Column) -> Column:
        return let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
        )

    return _normalise(let(scores, shift_and_exp))
