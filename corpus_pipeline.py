"""A five-stage pipeline that turns raw documents into training tokens. Each stage reads the previous stage's output.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the folder of input tables. All but the last preserve
the document columns. See the operators for how null, empty, long and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.frames import SMALL_BATCH_CONF, select_texts
from cardsieve.llm.jobs import read_corpus_table
from cardsieve.llm.language import drop_unidentified
from cardsieve.llm.language_model import LanguageModel
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.pieces import PieceTokenizer
from cardsieve.llm.secret_scan import redact_secrets
from cardsieve.session import overridden
from cardsieve.sources.scratch import resolve_output_folder, working_space


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified confidently, including those with null or empty text.

    Candidate languages come from the labels in `lang`. If there are no labels, all documents are kept.
    """
    model = LanguageModel.fit(docs)
    return drop_unidentified(docs, model) if model.languages else docs


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near or exact duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` if present. All rows are kept; null text stays null."""
    masked = redact_secrets(docs)
    return (
        masked.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, ids and n_tokens for each document. Null or empty text yields no token IDs."""
    return (
        PieceTokenizer(spark)
        .encode(select_texts(docs))
        .withColumn("n_tokens", size("ids").cast("bigint"))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents. Each result is written as Parquet under its stage name and read back.

    Without `out_dir`, results go to scratch storage in the shared folder and last until the application exits.
    """
    out = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_space(spark):
            result = stage(spark, docs, sf_dir)
            with overridden(spark, SMALL_BATCH_CONF):
                docs = out.write_table(name, result)
    return docs
