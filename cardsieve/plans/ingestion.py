"""Transaction ingestion jobs: reading CSV exports, cleaning and sampling."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.functions.parsing import parse_time
from cardsieve.names import CARD, DEFAULT_SEED, LABEL, ROW_KEY, TIME
from cardsieve.operators import cleaning
from cardsieve.operators.sampling import sample_exact, take_earliest
from cardsieve.plans.inputs import CLEAN, apply_per_file, union_per_source
from cardsieve.session import run_concurrently
from cardsieve.sources.csv_export import parse_csv_lines, read_csv_lines
from cardsieve.sources.schemas import CSV_LINE_SCHEMA, TRANSACTION_SCHEMA
from cardsieve.sources.scratch import materialize, resolve_output_folder
from cardsieve.sources.tables import read_table

_SAMPLE_COLUMNS = (*ROW_KEY, TIME, CARD, "trans_num", LABEL)


def ingest_transaction_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_path: str | None = None,
    table: str = "transactions",
) -> DataFrame:
    """Parse exported CSV lines into typed columns, quarantining malformed lines and those with invalid numbers.

    Reads the CSV files at `csv_path` if given, otherwise the 'csv_lines' table, and returns every line's status
    and values. Writes '<table>.parquet', in the schema that the other jobs read, and '<table>_quarantine'.
    """
    out = resolve_output_folder(spark, out_dir)
    lines_df = (
        read_csv_lines(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "csv_lines")
    )
    parsed_df = materialize(parse_csv_lines(lines_df))
    is_valid = col("status") == "ok"
    valid_df = parsed_df.where(is_valid).select(
        col("line_id").alias("row_id"), *TRANSACTION_SCHEMA.names, "file_name"
    )
    run_concurrently(
        spark,
        lambda: out.write_table(f"{table}.parquet", valid_df),
        lambda: out.write_table(
            f"{table}_quarantine",
            parsed_df.where(~is_valid).select(*CSV_LINE_SCHEMA.names, "status"),
        ),
    )
    return parsed_df.drop("line")


def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean both files: parse dates, drop exact duplicates and invalid rows, and impute missing values.

    For each source, writes 'clean/<source>', 'quarantine/<source>' (the rejected rows) and 'audit/<source>.json'.
    """
    out = resolve_output_folder(spark, out_dir)

    def clean_source(source: str) -> DataFrame:
        raw_df = read_table(spark, data_dir, source)
        validated_df = materialize(cleaning.deduplicate_and_validate(raw_df))
        valid_df = cleaning.select_valid_rows(validated_df)
        clean_df, *_ = run_concurrently(
            spark,
            lambda: (out / CLEAN).write_table(
                source,
                cleaning.impute_missing_values(
                    valid_df, cleaning.fit_medians(valid_df)
                ),
            ),
            lambda: (out / "quarantine").write_table(
                source, cleaning.get_rejected_rows(raw_df, validated_df)
            ),
            lambda: (out / "audit").write_json(
                source, cleaning.audit(validated_df).first().asDict()
            ),
        )
        return clean_df

    return union_per_source(spark, clean_source)


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per file, the rows dropped by each cleaning rule and the missing values imputed."""
    return apply_per_file(
        spark,
        data_dir,
        lambda raw_df: cleaning.audit(cleaning.deduplicate_and_validate(raw_df)),
    )


def dropped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row rejected by cleaning, keyed by source and row_id, with the first rule it failed."""
    rejected_df = apply_per_file(
        spark,
        data_dir,
        lambda raw_df: cleaning.get_rejected_rows(
            raw_df, cleaning.deduplicate_and_validate(raw_df)
        ),
    )
    return rejected_df.select(*ROW_KEY, "trans_num", "failed_rule")


def earliest_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = 0.3,
) -> DataFrame:
    """Take the earliest `share` of each raw file's rows. Unlike random sampling, this keeps card histories intact.

    The output layout matches `sample_transactions`, so `out_dir` can be used as a `data_dir`.
    """
    return _write_samples(
        spark,
        data_dir,
        out_dir,
        lambda raw_df: take_earliest(raw_df, parse_time(col(TIME)), share),
    )


def sample_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample an exact fraction of each raw file, for faster experiments.

    The samples are written in time order under the input tables' names, so `out_dir` can be used as a `data_dir`.
    """
    return _write_samples(
        spark, data_dir, out_dir, lambda raw_df: sample_exact(raw_df, share, seed)
    )


def _write_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    sample_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    out = resolve_output_folder(spark, out_dir)
    if out.is_at(data_dir):
        raise ValueError(
            "the samples would replace the tables they are drawn from; choose another out_dir"
        )

    def sample_source(source: str) -> DataFrame:
        sampled_df = sample_fn(read_table(spark, data_dir, source))
        sorted_df = sampled_df.orderBy(parse_time(col(TIME)).asc_nulls_last(), "row_id")
        return out.write_table(f"{source}.parquet", sorted_df)

    return union_per_source(spark, sample_source).select(*_SAMPLE_COLUMNS)
