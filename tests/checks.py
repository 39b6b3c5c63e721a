"""Shared assertion helpers and brute-force reference metrics."""

import duckdb
import pytest

from cardsieve.plans.statements import build_sql_query
from cardsieve.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def records(df):
    return [row.asDict() for row in df.collect()]


def index_by_key(data, *key_columns):
    """Index the rows of a DataFrame or list by key, asserting that the keys are unique."""
    rows = data if isinstance(data, list) else records(data)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that the records match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        return [
            repr(value)
            for _, value in sorted(row.items())
            if not isinstance(value, float | None)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def assert_matches_sql(df, job, data_dir):
    """Assert that the DataFrame's schema and rows match the job's SQL query run in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_sql_query(job))
        expected_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(
            records(df),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )


def average_precision(labeled_scores):
    """Compute average precision from (label, score) pairs, using each fraud's score as a threshold."""
    flagged_labels = [
        [label for label, score in labeled_scores if score >= threshold]
        for is_fraud, threshold in labeled_scores
        if is_fraud
    ]
    return sum(sum(labels) / len(labels) for labels in flagged_labels) / len(
        flagged_labels
    )


def roc_auc(labeled_scores):
    fraud_scores, legit_scores = (
        [score for label, score in labeled_scores if label == target_label]
        for target_label in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in fraud_scores for b in legit_scores) / (
        len(fraud_scores) * len(legit_scores)
    )


def best_f1_threshold(labeled_scores):
    n_fraud = sum(label for label, _ in labeled_scores)

    def f1(threshold):
        flagged_labels = [
            label for label, score in labeled_scores if score >= threshold
        ]
        return 2 * sum(flagged_labels) / (len(flagged_labels) + n_fraud)

    return max(sorted({score for label, score in labeled_scores if label}), key=f1)


def assert_far_better_than_chance(labeled_scores):
    assert average_precision(labeled_scores) >= 10 * sum(
        label for label, _ in labeled_scores
    ) / len(labeled_scores)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
