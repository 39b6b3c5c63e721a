"""Secret detection with regex rules and randomness tests, using only built-in Spark functions.

Every long token is tested against the null hypothesis that it is uniformly random in its encoding. Tokens for which
the hypothesis is rejected are dropped, and the rest are reported. The p-value threshold is computed over the whole
corpus with the Benjamini-Hochberg procedure, stratified by encoding and length bucket, since longer tokens give the
tests more power and are less often words. At most `false_negative_rate` of the rejected tokens are therefore expected
to be random: tokens are rejected more readily where most are words than where most are keys. The threshold never
exceeds `false_negative_rate`, so that rate also bounds the fraction of keys missed, regardless of the number of words.
Tokens are deduplicated first, since duplicates add no evidence.

The texts are scanned twice and never shuffled; only the distinct long tokens and a histogram of their p-values are.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    from_json,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from cardsieve.llm.expressions import let, matches, replace_spans
from cardsieve.llm.frames import select_texts
from cardsieve.llm.randomness import (
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)

# Regex rules in tie-break order: (kind, pattern, capture group of the secret, minimum secret length).
RULES = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
KINDS = (*(rule[0] for rule in RULES), RANDOM)

MIN_TOKEN_LENGTH = 20
FALSE_NEGATIVE_RATE = 0.001
PLACEHOLDER = "[SECRET]"

# P-values are quantised to levels: -log2(p) in steps of 1/8. Rounding the level down keeps the p-value valid.
_LEVELS_PER_HALVING = 8
_TOP_LEVEL = 400
_LENGTH_CLASSES_PER_DOUBLING = 2


def find_secrets(
    documents: DataFrame,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    min_length: int = MIN_TOKEN_LENGTH,
    whole_matches: bool = False,
) -> DataFrame:
    """Return doc_id and secrets for each row, as an array of (kind, start, end) sorted by start, then kind.

    Offsets are in code points, end exclusive. The kinds are those of `RULES`, whose spans may overlap, and 'random'
    for a token of at least `min_length` characters that passes the randomness tests and does not equal a rule's span.
    Null and empty texts have no secrets. Each row is scanned separately and in full, regardless of its id or length.
    Other columns are ignored, and empty input gives an empty result.

    An assignment's span covers its value, or the full match including the name if `whole_matches` is set.
    """
    texts = select_texts(documents)
    secrets = _find_secret_spans(
        col("text"), texts, false_negative_rate, min_length, whole_matches
    )
    return texts.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    min_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `placeholder`, preserving all rows, columns and nulls."""
    spans = _find_secret_spans(
        coalesce("text", lit("")),
        select_texts(documents),
        false_negative_rate,
        min_length,
    )
    return documents.withColumn("text", replace_spans(col("text"), spans, placeholder))


def compute_rejection_levels(
    documents: DataFrame,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    min_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Return the lowest rejected level for each stratum (encoding and length bucket) that has any rejections.

    There are at most 64 length buckets for each of nine encodings, and 401 levels.
    """
    tokens = documents.select(
        explode(regexp_extract_all("text", lit(_token_pattern(min_length)), 0)).alias(
            "token"
        )
    )
    histogram = (
        tokens.distinct()
        .select(inline(array(_score_token(col("token")))))
        .groupBy("stratum", "level")
        .count()
    )
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy(desc("level")))
    n_tests = F.sum("count").over(window)
    p_value = F.pow(2, -col("level") / _LEVELS_PER_HALVING)
    flagged = histogram.withColumn(
        "clears", p_value <= false_negative_rate * rank / n_tests
    )
    return (
        flagged.where(col("clears") & isnotnull("stratum"))
        .groupBy("stratum")
        .agg(F.min("level").alias("level"))
    )


def _token_pattern(min_length: int) -> str:
    return f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}"


def _score_token(token: Column) -> Column:
    """Return a struct of the token's stratum (null if no encoding matches) and its p-value level."""

    def score_for_encoding(encoding: Column) -> Column:
        length_bucket = floor(log2(length(token) + 0.5) * _LENGTH_CLASSES_PER_DOUBLING)
        p_value = when(
            encoding.isNotNull(),
            combined_p_value(run_randomness_tests(token, encoding["alphabet"])),
        )
        level = least(floor(-log2(p_value) * _LEVELS_PER_HALVING), lit(_TOP_LEVEL))
        return struct(
            concat(encoding["name"], lit("/"), length_bucket).alias("stratum"),
            level.alias("level"),
        )

    return let(infer_encoding(token), score_for_encoding)


def _find_secret_spans(
    text: Column,
    corpus: DataFrame,
    false_negative_rate: float,
    min_length: int,
    whole_matches: bool = False,
) -> Column:
    levels = dict(
        compute_rejection_levels(corpus, false_negative_rate, min_length).collect()
    )
    rejection_levels = from_json(lit(json.dumps(levels)), "map<string, bigint>")

    def is_random(score: Column) -> Column:
        threshold = coalesce(
            try_element_at(rejection_levels, score["stratum"]), lit(_TOP_LEVEL)
        )
        return score["level"] < threshold

    def add_random_spans(rule_spans: Column) -> Column:
        spans = F.filter(
            matches(text, _token_pattern(min_length)),
            lambda span: let(_score_token(span["token"]), is_random),
        )
        new_spans = transform(
            array_except(transform(spans, _packed), transform(rule_spans, _packed)),
            _unpack_span,
        )
        return sort_array(
            concat(rule_spans, _with_sort_keys(new_spans, KINDS.index(RANDOM)))
        )

    def resolve_kind_name(span: Column) -> Column:
        return struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            *(span[n].alias(n) for n in ("start", "end")),
        )

    spans_by_kind = (_match_rule(text, *rule[1:], whole_matches) for rule in RULES)
    rule_spans = concat(
        *(
            _with_sort_keys(spans, kind_index)
            for kind_index, spans in enumerate(spans_by_kind)
        )
    )
    return transform(let(rule_spans, add_random_spans), resolve_kind_name)


def _match_rule(
    text: Column, pattern: str, group: int, min_length: int, whole_matches: bool
) -> Column:
    if whole_matches and group:
        spans = matches(text, pattern)
        return F.filter(
            spans,
            lambda span: length(regexp_extract(span["token"], pattern, group))
            >= min_length,
        )
    return F.filter(
        matches(text, pattern, group),
        lambda span: span["end"] - span["start"] >= min_length,
    )


def _with_sort_keys(spans: Column, kind_index: int) -> Column:
    """Convert spans to (start, kind, end) structs, which sort by start and then by kind."""
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            lit(kind_index).alias("kind"),
            span["end"].alias("end"),
        ),
    )


def _packed(span: Column) -> Column:
    """Pack start and end into one bigint so that array set operations run in linear time."""
    return shiftleft(span["start"].cast("bigint"), 32) + span["end"]


def _unpack_span(span: Column) -> Column:
    return struct(
        shiftright(span, 32).cast("int").alias("start"),
        (span % 2**32).cast("int").alias("end"),
    )
