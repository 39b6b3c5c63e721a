"""Language identification tests using three synthetic languages with disjoint alphabets and one shared word, 'oo'."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import trim
from cardsieve.llm.language import (
    FusionConfig,
    document_evidence,
    drop_unidentified,
    identify_languages,
    page_evidence,
)
from cardsieve.llm.language_model import LanguageModel
from cardsieve.llm.markup import extract_domain, extract_tld
from tests.checks import index_by_key
from tests.llm.corpora import edge_case_rows, random_text, table

LETTERS_BY_LANGUAGE = {"de": "abcd", "en": "efgh", "fr": "iklm"}
EVIDENCE_SCHEMA = "id string, text string, host string, declared string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
AMBIGUOUS_WORD = "oo"


def make_language_text(language, n_words=40):
    """Generate text that differs between languages only in its alphabet, so 'oo' is equally likely in each."""
    return random_text(random.Random(n_words), n_words, LETTERS_BY_LANGUAGE[language])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (make_language_text(language, 3000) + " oo" * 50, language)
        for language in LETTERS_BY_LANGUAGE
    ]
    return LanguageModel.fit(
        table(spark, [*examples, (None, "de"), ("x", None)], "text string, lang string")
    )


def identify_languages_by_id(spark, model, rows, **options):
    return index_by_key(
        identify_languages(
            table(spark, rows, EVIDENCE_SCHEMA), model, ["id"], FusionConfig(**options)
        ),
        "id",
    )


def test_metadata_resolves_ambiguous_text_without_overriding_unambiguous_text(
    spark, model
):
    language_by_host = {
        "a.site.org": "de",
        "b.site.org": "en",
        "www.shop.net": "fr",
    } | {f"s{n}.xx": "de" for n in range(3)}
    rows = [
        (f"{host}/{n}", make_language_text(lang), host, lang)
        for host, lang in language_by_host.items()
        for n in range(30)
    ]
    expected = {
        ("host", AMBIGUOUS_WORD, "b.site.org", None): "en",
        ("domain", AMBIGUOUS_WORD, "new.shop.net", None): "fr",
        ("learnt suffix", AMBIGUOUS_WORD, "new.xx", None): "de",
        ("country suffix", AMBIGUOUS_WORD, "new.fr", None): "fr",
        ("declared", AMBIGUOUS_WORD, None, "en"): "en",
        ("clear text", make_language_text("fr"), "a.site.org", "de"): "fr",
        ("other script", "совсем другой язык", "a.site.org", "de"): "und",
    }
    predictions = identify_languages_by_id(spark, model, [*rows, *expected])
    assert {case: predictions[case[0]]["language"] for case in expected} == expected


def test_prior_is_smoothed_hierarchically(spark, model):
    hosts = {
        "a.site.org": ("de", 3),
        "b.site.org": ("en", 2),
        "other.org": ("de", 1),
        "far.net": ("fr", 3),
    }
    rows = [
        (f"{host}/{n}", make_language_text(lang), host, None)
        for host, (lang, n_pages) in hosts.items()
        for n in range(n_pages)
    ]
    predictions = identify_languages_by_id(
        spark,
        model,
        [*rows, ("asked", AMBIGUOUS_WORD, "a.site.org", None)],
        prior_strength=2.0,
    )
    corpus_prior = (4 + 1 / 3 + 1) / (10 + 3)
    tld_prior = (1 + 2 * corpus_prior) / (1 + 2)
    domain_prior = (0 + 2 * tld_prior) / (2 + 2)
    assert predictions["asked"]["confidence"] == pytest.approx(
        (3 + 2 * domain_prior) / (3 + 2), abs=1e-5
    )


def test_uninformative_language_declarations_are_discounted(spark, model):
    rows = [
        (f"{lang}/{n}", make_language_text(lang), None, "en")
        for lang in LETTERS_BY_LANGUAGE
        for n in range(200)
    ]
    assert (
        identify_languages_by_id(
            spark, model, [*rows, ("asked", AMBIGUOUS_WORD, None, "en")]
        )["asked"]["confidence"]
        < 0.4
    )


def test_page_evidence_extracts_text_language_and_host(spark):
    pages = [
        (
            1,
            "HTTPS://me@News.Example.co.uk.:80/a?b",
            "<HTML xml:lang='FR-ca'><script>x='</p>'</script><p>a&amp;b<!--c",
        ),
        (
            2,
            "http://10.0.0.1",
            '<meta content="de, en" http-equiv="Content-Language"><nav>menu</nav>1 < 2',
        ),
        (3, "no address", '<html data-lang="es">'),
        (4, None, None),
    ]
    evidence_df = page_evidence(
        table(spark, pages, "page_id bigint, url string, html string")
    ).orderBy("page_id")
    assert evidence_df.select(
        trim("text"),
        "declared",
        "host",
        extract_domain(evidence_df.host),
        extract_tld(evidence_df.host),
    ).collect() == [
        ("a b", "fr", "news.example.co.uk", "example.co.uk", "uk"),
        ("1 < 2", "de", "10.0.0.1", "0.1", ""),
        ("", None, "", "", ""),
        (None, None, None, None, None),
    ]


def test_edge_cases_and_empty_input(spark, model):
    rows = [
        (1, make_language_text("de"), None),
        (1, make_language_text("de"), None),
        (None, make_language_text("en"), "s"),
        (2, "1234 ...", "s"),
    ]
    documents_df = table(
        spark, rows + [(*row, None) for row in edge_case_rows(9000)], DOCUMENTS_SCHEMA
    )
    predictions = identify_languages(
        document_evidence(documents_df), model, ["doc_id"]
    ).collect()
    assert len(predictions) == documents_df.count()
    assert {
        tuple(row)[1:4] for row in predictions if row.doc_id in (2, 9000, 9001, 9002)
    } == {("und", 0.0, False)}

    identified_df = drop_unidentified(table(spark, rows, DOCUMENTS_SCHEMA), model)
    assert identified_df.columns == documents_df.columns and Counter(
        row.doc_id for row in identified_df.collect()
    ) == {1: 2, None: 1}
    assert (
        drop_unidentified(
            table(spark, [], DOCUMENTS_SCHEMA), model, wanted=["en"]
        ).collect()
        == []
    )
